WITH taken AS (
    SELECT upper(iata_code_reporting_airline) AS airline_code, (year(flightdate), upper(origin), upper(dest)) AS market,
        arrdelayminutes
    FROM flights
    WHERE airline_code || origin || dest IS NOT NULL AND flightdate IS NOT NULL AND arrdelayminutes IS NOT NULL
        AND cancelled IS DISTINCT FROM 1
), compared AS (
    SELECT *, (
        SELECT avg(b.arrdelayminutes) FROM taken b WHERE b.market = a.market AND b.airline_code <> a.airline_code
    ) AS benchmark
    FROM taken a
)
SELECT
    airline_code, count(*) AS flights, count(benchmark) AS compared_flights,
    avg(arrdelayminutes) FILTER (benchmark IS NOT NULL) AS own_delay, avg(benchmark) AS rival_delay
FROM compared GROUP BY ALL
