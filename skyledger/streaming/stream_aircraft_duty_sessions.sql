WITH departures AS (
    SELECT tail_number, airtime, flightdate + to_minutes(
        CASE WHEN crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
            THEN crsdeptime // 100 * 60 + crsdeptime % 100 END
    ) AS clock,
    date_diff('minute', lag(clock) OVER (PARTITION BY tail_number ORDER BY clock), clock) AS rest
    FROM flights WHERE tail_number IS NOT NULL AND clock IS NOT NULL AND cancelled IS DISTINCT FROM 1
), numbered AS (
    SELECT *, count(*) FILTER (rest >= 480) OVER (PARTITION BY tail_number ORDER BY clock) AS spell FROM departures
)
SELECT
    tail_number, min(clock)::date AS start_date, (hour(min(clock)) * 60 + minute(min(clock)))::int AS start_minute,
    date_diff('minute', min(clock), max(clock)) AS span_minutes, count(*) AS legs,
    sum(coalesce(airtime, 0)) AS air_minutes
FROM numbered GROUP BY tail_number, spell
