WITH legs AS (
    SELECT
        upper(iata_code_reporting_airline) AS airline_code, upper(origin) AS origin_code,
        upper(dest) AS destination_code,
        CASE WHEN crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
            THEN crsdeptime // 100 * 60 + crsdeptime % 100 END AS dep,
        CASE WHEN crsarrtime BETWEEN 0 AND 2400 AND crsarrtime % 100 < 60
            THEN crsarrtime // 100 * 60 + crsarrtime % 100 END AS arr,
        epoch(flightdate) / 60 + dep AS leaves, epoch(flightdate) / 60 + arr + if(dep - arr > 240, 1440, 0) AS lands,
        cancelled = 1 OR diverted = 1 AS lost, coalesce(arrdelay, 0) AS delay
    FROM flights WHERE dep + arr IS NOT NULL
)
SELECT
    a.destination_code AS airport_code, a.airline_code, count(*) AS connections,
    count(*) FILTER (a.lost OR b.leaves - a.lands - a.delay < 30) AS broken_connections
FROM legs a JOIN legs b ON b.airline_code = a.airline_code AND b.origin_code = a.destination_code
WHERE b.leaves BETWEEN a.lands + 45 AND a.lands + 180 AND b.destination_code <> a.origin_code
GROUP BY ALL
