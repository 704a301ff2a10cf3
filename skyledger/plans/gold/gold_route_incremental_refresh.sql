-- Doubles go through text to be rounded half up on their shortest decimal form.
SELECT
    year(flightdate)::int AS flight_year, upper(origin) AS origin_code, upper(dest) AS destination_code,
    CASE WHEN bool_and(year < 2022) THEN 'kept' WHEN bool_and(year >= 2022) THEN 'inserted'
        ELSE 'updated' END AS change,
    count(*) AS number_of_flights, count(DISTINCT upper(iata_code_reporting_airline)) AS number_of_airlines_on_route,
    round((avg(arrdelayminutes) FILTER (cancelled IS DISTINCT FROM 1))::varchar::decimal(38, 18), 2)::double
        AS avg_arrival_delay
FROM flights GROUP BY ALL
