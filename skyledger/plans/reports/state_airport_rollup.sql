SELECT
    CASE grouping(flight_year, state, origin_code)
        WHEN 0 THEN 'airport' WHEN 1 THEN 'state' WHEN 3 THEN 'year' ELSE 'total'
    END AS level,
    flight_year, state, origin_code, count(*) AS departures, count(*) FILTER (cancelled = 1) AS cancelled_departures,
    count(DISTINCT tail_number) AS aircraft, avg(((cancelled = 1 OR depdel15 = 1) IS NOT TRUE)::int) AS on_time_share
FROM (SELECT *, year(flightdate)::int AS flight_year, originstate AS state, upper(origin) AS origin_code FROM flights)
GROUP BY ROLLUP (flight_year, state, origin_code) HAVING count(*) > 0
