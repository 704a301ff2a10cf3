-- Doubles go through text to be rounded half up on their shortest decimal form.
SELECT
    year(flightdate)::int AS flight_year, month(flightdate)::int AS flight_month,
    upper(iata_code_reporting_airline) AS airline_code, reporting_airline,
    round((avg(distance))::varchar::decimal(38, 18), 2)::double AS avg_distance_travelled,
    round((sum(distance))::varchar::decimal(38, 18), 2)::double AS total_distance_travelled
FROM flights GROUP BY ALL
