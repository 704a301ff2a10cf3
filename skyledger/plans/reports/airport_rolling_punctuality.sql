WITH days AS (
    SELECT DISTINCT upper(origin) AS origin_code, flightdate AS day FROM flights
)
SELECT
    origin_code, day AS flightdate, count(*) FILTER (f.flightdate = day) AS departures, count(*) AS departures_28d,
    avg(((cancelled = 1 OR depdel15 = 1) IS NOT TRUE)::int) AS on_time_share_28d
FROM days JOIN flights f ON upper(origin) = origin_code AND f.flightdate BETWEEN day - 27 AND day GROUP BY 1, 2
