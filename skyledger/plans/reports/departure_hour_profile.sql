SELECT
    upper(origin) AS origin_code, (dayofweek(flightdate) + 1)::int AS day_of_week,
    crsdeptime // 100 % 24 AS departure_hour,
    count(*) AS departures, count(*) FILTER ((cancelled = 1 OR depdel15 = 1) IS NOT TRUE) AS on_time_departures,
    avg(depdelayminutes) FILTER (cancelled IS DISTINCT FROM 1) AS avg_departure_delay
FROM flights
WHERE origin IS NOT NULL AND flightdate IS NOT NULL AND crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
GROUP BY ALL
