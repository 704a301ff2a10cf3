WITH domestic AS (
    SELECT * FROM airports WHERE country = 'US' AND iata <> ''
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY code, city, elevation, icao, lat, lon, name, state, tz) = 1
)
SELECT
    flightdate, reporting_airline, iata_code_reporting_airline, tail_number, flight_number_reporting_airline,
    origin, origincityname, originstate, dest, destcityname, deststate,
    crsdeptime, deptime, depdelay, depdelayminutes, depdel15, departuredelaygroups,
    crsarrtime, arrtime, arrdelayminutes, arrivaldelaygroups, cancelled, cancellationcode, diverted,
    crselapsedtime, actualelapsedtime, airtime, f.flights, distance, distancegroup,
    carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay,
    (flightdate IS NULL)::int AS flightdate_null, (reporting_airline IS NULL)::int AS reporting_airline_null,
    (origin IS NULL)::int AS origin_null, (dest IS NULL)::int AS dest_null, (depdelay IS NULL)::int AS dep_delay_flag,
    if(origin = dest, 1, 0) AS same_origin_destination, (originstate || deststate IS NOT NULL)::int AS is_domestic_flag,
    year, month, dep_delay_flag AS flightnull, origin_null AS originnull, flightnull + originnull AS total_nulls,
    flightdate_null + reporting_airline_null + total_nulls + dest_null + same_origin_destination + is_domestic_flag
        AS total_null_count,
    printf('%02d:%02d', crsdeptime // 100, crsdeptime % 100) AS crs_dep_time_std,
    printf('%02d:%02d', crsarrtime // 100, crsarrtime % 100) AS crs_arr_time_std,
    (crsdeptime - crsdeptime // 100 * 40)::bigint AS crs_dep_minutes,
    (crsarrtime - crsarrtime // 100 * 40)::bigint AS crs_arr_minutes,
    if(crsdeptime = 2400, 0, crs_dep_minutes) AS crs_dep_minutes_safe,
    if(crsarrtime = 2400, 0, crs_arr_minutes) AS crs_arr_minutes_safe,
    (cancelled = 1) IS TRUE AS is_cancelled, (diverted = 1) IS TRUE AS is_diverted,
    (depdel15 = 1) IS TRUE AS is_departure_delayed, (arrivaldelaygroups > 0) IS TRUE AS is_arrival_delayed,
    CASE
        WHEN cancelled = 1 THEN 'Cancelled'
        WHEN arrdelayminutes < 0 THEN 'Early'
        WHEN arrdelayminutes BETWEEN 0 AND 14 THEN 'On Time'
        WHEN arrdelayminutes BETWEEN 15 AND 44 THEN 'Minor Delay'
        WHEN arrdelayminutes BETWEEN 45 AND 120 THEN 'Major Delay'
        WHEN arrdelayminutes > 120 THEN 'Severe Delay'
    END AS arrival_delay_category_bucket,
    year(flightdate)::int AS flight_year, month(flightdate)::int AS flight_month,
    quarter(flightdate)::int AS flight_quarter, (dayofweek(flightdate) + 1)::int AS day_of_week,
    upper(iata_code_reporting_airline) AS airline_code, upper(origin) AS origin_code, upper(dest) AS destination_code,
    MAP {'A': 'Carrier', 'B': 'Weather', 'C': 'National_Security', 'D': 'Security_Concern'}[cancellationcode]
        AS cancellation_reason,
    a.lat AS origin_lat, a.lon AS origin_lon, b.lat AS dest_lat, b.lon AS dest_lon,
    round(2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    )), 5) AS haversine_distance_km
FROM flights f LEFT JOIN domestic a ON a.iata = origin LEFT JOIN domestic b ON b.iata = dest
