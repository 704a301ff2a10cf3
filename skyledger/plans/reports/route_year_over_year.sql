WITH taken AS (
    SELECT year(flightdate)::int AS y, upper(origin) AS origin_code, upper(dest) AS destination_code,
        ((cancelled = 1 OR arrivaldelaygroups > 0) IS NOT TRUE)::int AS on_time
    FROM flights WHERE origin || dest IS NOT NULL AND flightdate IS NOT NULL
), years AS (
    SELECT DISTINCT y AS flight_year FROM taken WHERE y - 1 IN (SELECT y FROM taken)
)
SELECT
    flight_year, origin_code, destination_code,
    CASE WHEN min(y) = flight_year THEN 'new' WHEN max(y) < flight_year THEN 'dropped' ELSE 'continued' END AS status,
    count(*) FILTER (y = flight_year) AS flights, count(*) FILTER (y < flight_year) AS prior_flights,
    avg(on_time) FILTER (y = flight_year) AS on_time_share, avg(on_time) FILTER (y < flight_year) AS prior_on_time_share
FROM years JOIN taken ON y BETWEEN flight_year - 1 AND flight_year GROUP BY 1, 2, 3
