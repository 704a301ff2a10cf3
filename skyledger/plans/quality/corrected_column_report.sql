WITH cells AS (
    FROM (
        SELECT
            (flightdate, reporting_airline, flight_number_reporting_airline, origin, dest) AS flight,
            COLUMNS(* EXCLUDE (
                flightdate, reporting_airline, flight_number_reporting_airline, origin, dest, year, month
            ))::varchar
        FROM flights
        WHERE flightdate::varchar || reporting_airline || flight_number_reporting_airline || origin || dest IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY flight) > 1
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE flight)))
), versions AS (
    SELECT flight, column_name, count(*) AS versions FROM (SELECT DISTINCT * FROM cells) GROUP BY ALL
)
SELECT
    column_name, count(*) AS repeated_flights, count(*) FILTER (versions > 1) AS corrected_flights,
    corrected_flights / repeated_flights AS corrected_share
FROM versions GROUP BY column_name
