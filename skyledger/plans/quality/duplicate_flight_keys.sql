SELECT
    flightdate, reporting_airline, flight_number_reporting_airline, origin, dest,
    row_number() OVER (flight ORDER BY year, month) AS row_num, year, month, count(*) OVER flight AS copies
FROM flights
WINDOW flight AS (PARTITION BY flightdate, reporting_airline, flight_number_reporting_airline, origin, dest)
QUALIFY row_num > 1
