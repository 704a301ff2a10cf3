WITH days AS (
    SELECT
        struct_pack(reporting_airline, flight_number_reporting_airline, origin, dest) AS service, flightdate,
        bool_or((cancelled = 1 OR arrivaldelaygroups > 0) IS TRUE) AS bad
    FROM flights
    WHERE reporting_airline || flight_number_reporting_airline || origin || dest IS NOT NULL AND flightdate IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT
        *, count(*) OVER whole AS operating_days, count(*) FILTER (bad) OVER whole AS bad_days,
        count(*) FILTER (NOT bad) OVER (whole ORDER BY flightdate) AS good_days_before
    FROM days WINDOW whole AS (PARTITION BY service)
), longest AS (
    SELECT
        service, operating_days, bad_days,
        count(*) AS longest_streak, min(flightdate) AS streak_start, max(flightdate) AS streak_end
    FROM numbered WHERE bad GROUP BY service, operating_days, bad_days, good_days_before
    QUALIFY row_number() OVER (PARTITION BY service ORDER BY longest_streak DESC, streak_start) = 1
)
SELECT service.*, * EXCLUDE (service) FROM longest
