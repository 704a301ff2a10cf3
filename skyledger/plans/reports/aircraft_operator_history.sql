WITH days AS (
    SELECT tail_number, flightdate, upper(iata_code_reporting_airline) AS airline_code
    FROM flights WHERE tail_number || airline_code IS NOT NULL AND flightdate IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY tail_number, flightdate ORDER BY count(*) DESC, airline_code) = 1
), periods AS (
    SELECT *, row_number() OVER (PARTITION BY tail_number ORDER BY flightdate)
        - row_number() OVER (PARTITION BY tail_number, airline_code ORDER BY flightdate) AS period
    FROM days
)
SELECT
    tail_number, airline_code, min(flightdate) AS first_day, max(flightdate) AS last_day,
    lead(first_day) OVER (PARTITION BY tail_number ORDER BY first_day) AS effective_end_date, count(*) AS active_days
FROM periods GROUP BY tail_number, airline_code, period
