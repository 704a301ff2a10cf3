-- Doubles go through text to be rounded half up on their shortest decimal form.
WITH domestic AS (
    SELECT * FROM airports WHERE country = 'US' AND iata <> ''
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY code, city, elevation, icao, lat, lon, name, state, tz) = 1
)
SELECT
    year(flightdate)::int AS flight_year, month(flightdate)::int AS flight_month,
    iata AS origin_code, name, city, state, lon, lat,
    count(*) AS total_departure, count(*) FILTER (cancelled = 1) AS total_cancelled_departure,
    round((avg(depdelayminutes) FILTER (cancelled IS DISTINCT FROM 1))::varchar::decimal(38, 18), 2)::double
        AS avg_delayed_departure,
    count(*) FILTER ((cancelled = 1 OR depdel15 = 1) IS NOT TRUE) AS total_on_time_departure,
    round((avg(distance))::varchar::decimal(38, 18), 2)::double AS avg_route_distance,
    count(*) AS number_of_flights_operating,
    round((avg(airtime) FILTER (cancelled IS DISTINCT FROM 1))::varchar::decimal(38, 18), 2)::double AS avg_airtime,
    round((total_on_time_departure / total_departure * 100)::varchar::decimal(38, 18), 2)::double
        AS departure_on_time_percentage,
    concat_ws('-', flight_year, flight_month) AS year_month
FROM flights JOIN domestic ON iata = upper(origin) GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
