WITH bad_days AS (
    SELECT
        upper(origin) AS origin_code, flightdate, count(*) AS n, count(*) FILTER (cancelled = 1 OR depdel15 = 1) AS hit,
        sum(coalesce(weatherdelay, 0)) AS weather,
        flightdate - (row_number() OVER (PARTITION BY origin_code ORDER BY flightdate))::int AS episode
    FROM flights WHERE origin IS NOT NULL AND flightdate IS NOT NULL GROUP BY 1, 2 HAVING hit >= 2 AND hit > n / 2
)
SELECT
    origin_code, min(flightdate) AS first_day, max(flightdate) AS last_day, count(*)::int AS days,
    sum(n)::bigint AS departures, sum(hit)::bigint AS disrupted, sum(weather) AS weather_minutes
FROM bad_days GROUP BY origin_code, episode
