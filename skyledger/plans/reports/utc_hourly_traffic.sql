WITH domestic AS (
    SELECT * FROM airports WHERE country = 'US' AND iata <> ''
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY code, city, elevation, icao, lat, lon, name, state, tz) = 1
), scheduled AS (
    SELECT tz, crselapsedtime, flightdate + to_minutes(
        CASE WHEN crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
            THEN crsdeptime // 100 * 60 + crsdeptime % 100 END
    ) AS clock
    FROM flights JOIN domestic ON iata = upper(origin)
    WHERE crselapsedtime > 0 AND clock IS NOT NULL AND tz IN (SELECT name FROM pg_timezone_names())
), readings AS (
    -- The clock as DuckDB reads it, and as read with the offset of the day before.
    SELECT *, timezone(tz, clock) AS plain, timezone(tz, clock - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS old
    FROM scheduled
), legs AS (
    SELECT
        timezone('UTC', if(timezone(tz, old) = clock OR timezone(tz, plain) <> clock, old, plain)) AS leaves,
        leaves + to_seconds(crselapsedtime * 60) AS lands
    FROM readings
), events AS (
    SELECT leaves AS instant, 1 AS change FROM legs UNION ALL SELECT lands, -1 FROM legs
)
SELECT
    instant::date AS utc_date, hour(instant)::int AS utc_hour,
    count(*) FILTER (change = 1) AS departures, count(*) FILTER (change = -1) AS arrivals,
    (sum(sum(change)) OVER (ORDER BY utc_date, utc_hour))::bigint AS under_way
FROM events GROUP BY 1, 2
