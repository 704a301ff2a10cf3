SELECT flightdate, reporting_airline, count(*) AS flights
FROM (SELECT DISTINCT flightdate, reporting_airline, flight_number_reporting_airline, origin, dest FROM flights)
GROUP BY ALL
