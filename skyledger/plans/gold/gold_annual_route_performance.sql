-- Doubles go through text to be rounded half up on their shortest decimal form.
SELECT
    year(flightdate)::int AS flight_year, concat_ws('-', upper(origin), upper(dest)) AS route,
    upper(origin) AS origin_code, upper(dest) AS destination_code, count(*) AS number_of_flights,
    round((avg(arrdelayminutes) FILTER (cancelled IS DISTINCT FROM 1))::varchar::decimal(38, 18), 2)::double
        AS avg_arrival_delay,
    round((avg(distance))::varchar::decimal(38, 18), 2)::double AS avg_distance_travelled,
    count(*) FILTER (arrivaldelaygroups > 0) AS total_delayed_flights,
    count(*) FILTER ((cancelled = 1 OR arrivaldelaygroups > 0) IS NOT TRUE) AS total_on_time_flights,
    count(DISTINCT upper(iata_code_reporting_airline)) AS number_of_airlines_on_route,
    round((total_on_time_flights / number_of_flights * 100)::varchar::decimal(38, 18), 2)::double
        AS on_time_percentage_airline_percentage
FROM flights GROUP BY 1, 2, 3, 4
