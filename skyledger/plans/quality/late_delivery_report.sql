WITH lagged AS (
    SELECT
        year(flightdate)::int AS flight_year, month(flightdate)::int AS flight_month,
        (year - flight_year) * 12 + month - flight_month AS lag_months,
        row_number() OVER (
            PARTITION BY flightdate, reporting_airline, flight_number_reporting_airline, origin, dest
            ORDER BY lag_months
        ) = 1 AS is_new
    FROM flights WHERE flightdate IS NOT NULL
), counts AS (
    SELECT flight_year, flight_month, lag_months, count(*) AS row_count, count(*) FILTER (is_new) AS new_flights
    FROM lagged GROUP BY ALL
)
SELECT *, sum(new_flights) OVER (whole ORDER BY lag_months) / sum(new_flights) OVER whole AS known_share
FROM counts WINDOW whole AS (PARTITION BY flight_year, flight_month)
