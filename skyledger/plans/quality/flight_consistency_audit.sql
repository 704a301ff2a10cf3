WITH checked AS (
    SELECT
        reporting_airline,
        len([c FOR c IN [crsdeptime, deptime, crsarrtime, arrtime] IF c < 0 OR c > 2400 OR c % 100 > 59]) > 0 AS clock,
        CASE WHEN crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
            THEN crsdeptime // 100 * 60 + crsdeptime % 100 END
            + depdelay - CASE WHEN deptime BETWEEN 0 AND 2400 AND deptime % 100 < 60
                THEN deptime // 100 * 60 + deptime % 100 END
            AS drift,
        abs(drift - 1440 * round(drift / 1440)) > 0.001 AS departure,
        abs(actualelapsedtime - (taxiout + airtime + taxiin)) > 0.001 AS elapsed,
        arrdelayminutes >= 15 AND abs(
            arrdelayminutes - list_sum([0, carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay])
        ) > 0.001 AS cause,
        cancelled = 1 AND coalesce(cancellationcode, '') NOT IN ('A', 'B', 'C', 'D') AS reason
    FROM flights
)
SELECT
    reporting_airline, count(*) AS row_count, count(*) FILTER (clock) AS bad_clock,
    count(*) FILTER (departure) AS departure_mismatch, count(*) FILTER (elapsed) AS elapsed_mismatch,
    count(*) FILTER (cause) AS cause_mismatch, count(*) FILTER (reason) AS bad_reason,
    count(*) FILTER (clock OR departure OR elapsed OR cause OR reason) AS any_issue
FROM checked GROUP BY ALL
