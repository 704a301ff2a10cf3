WITH taken AS (
    SELECT *, upper(iata_code_reporting_airline) AS airline_code,
        count(DISTINCT tail_number) OVER (PARTITION BY airline_code, flightdate) AS flying
    FROM flights WHERE tail_number || airline_code IS NOT NULL AND flightdate IS NOT NULL
        AND cancelled IS DISTINCT FROM 1
)
SELECT
    year(flightdate)::int AS flight_year, month(flightdate)::int AS flight_month, airline_code,
    count(DISTINCT tail_number) AS aircraft, count(DISTINCT (tail_number, flightdate)) AS aircraft_days,
    count(*) / aircraft_days AS legs_per_day, sum(coalesce(airtime, 0)) / 60 / aircraft_days AS air_hours_per_day,
    max(flying) AS peak_aircraft
FROM taken GROUP BY 1, 2, 3
