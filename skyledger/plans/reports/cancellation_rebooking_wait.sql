WITH departures AS MATERIALIZED (
    SELECT
        upper(iata_code_reporting_airline) AS airline_code, upper(origin) AS origin_code, upper(dest) AS stop,
        flightdate, crsdeptime // 100 * 60 + crsdeptime % 100 AS leaves, (cancelled = 1) IS TRUE AS is_cancelled
    FROM flights
    WHERE crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
        AND flightdate IS NOT NULL AND airline_code || origin || dest IS NOT NULL
), waits AS (
    SELECT year(flightdate)::int AS flight_year, airline_code, (
        SELECT min(b.leaves) FROM departures b
        WHERE b.airline_code = a.airline_code AND b.origin_code = a.origin_code AND b.stop = a.stop
            AND b.flightdate = a.flightdate AND b.leaves > a.leaves AND NOT b.is_cancelled
    ) - leaves AS wait
    FROM departures a WHERE is_cancelled
)
SELECT
    flight_year, airline_code, count(*) AS cancellations, count(wait) AS with_later_flight,
    avg(wait) AS avg_wait_minutes, max(wait)::bigint AS max_wait_minutes
FROM waits GROUP BY ALL
