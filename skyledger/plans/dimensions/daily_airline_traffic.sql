WITH days AS (
    SELECT airline_code, unnest(range(1, 731))::int AS day_number, DATE '2020-12-31' + day_number AS full_date
    FROM (SELECT DISTINCT upper(iata_code_reporting_airline) AS airline_code FROM flights)
    WHERE airline_code IS NOT NULL
)
SELECT
    airline_code, full_date, day_number,
    count(flightdate) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
    (sum(count(flightdate)) OVER (PARTITION BY airline_code, year(full_date) ORDER BY full_date))::bigint
        AS year_to_date_flights
FROM days LEFT JOIN flights ON upper(iata_code_reporting_airline) = airline_code AND flightdate = full_date
GROUP BY 1, 2, 3
