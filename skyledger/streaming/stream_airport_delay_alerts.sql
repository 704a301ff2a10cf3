WITH windows AS (
    SELECT *, flightdate + to_hours(crsdeptime // 100 - unnest([0, 1, 2])) AS opens
    FROM flights
    WHERE origin IS NOT NULL AND flightdate IS NOT NULL AND crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
)
SELECT
    upper(origin) AS origin_code, opens::date AS window_date, hour(opens)::int AS window_hour,
    count(*) AS departures, count(*) FILTER (cancelled = 1 OR depdel15 = 1) AS disrupted
FROM windows GROUP BY ALL HAVING disrupted >= 2 AND disrupted > departures / 2
