WITH departures AS (
    SELECT upper(origin) AS origin_code, flightdate, flightdate + to_minutes(
        CASE WHEN crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
            THEN crsdeptime // 100 * 60 + crsdeptime % 100 END
    ) AS clock
    FROM flights
)
SELECT
    a.origin_code, year(a.flightdate)::int AS flight_year, month(a.flightdate)::int AS flight_month,
    count(*) AS peak_departures, a.clock::date AS peak_date, (hour(a.clock) * 60 + minute(a.clock))::int AS peak_minute
FROM (SELECT DISTINCT * FROM departures) a
JOIN departures b ON b.origin_code = a.origin_code AND b.clock >= a.clock AND b.clock < a.clock + INTERVAL 60 MINUTE
GROUP BY a.origin_code, a.flightdate, a.clock
QUALIFY row_number() OVER (PARTITION BY a.origin_code, flight_year, flight_month ORDER BY count(*) DESC, a.clock) = 1
