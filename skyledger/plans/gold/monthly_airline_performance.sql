WITH monthly AS (
    SELECT
        year(flightdate)::int AS flight_year, month(flightdate)::int AS flight_month,
        upper(iata_code_reporting_airline) AS airline_code, reporting_airline,
        count(*) AS total_flights, count(*) FILTER (arrivaldelaygroups > 0) AS delayed_flights,
        count(*) FILTER (cancelled = 1) AS total_flights_cancelled, count(*) FILTER (diverted = 1) AS total_diverted,
        avg(arrdelayminutes) FILTER (cancelled IS DISTINCT FROM 1) AS avg_arr_delay_minutes,
        avg(if(cancelled = 1 OR arrivaldelaygroups > 0, 0, 100)) AS on_time_flight_percentage,
        avg(if(cancelled = 1, 100, 0)) AS cancelled_flight_percentage
    FROM flights GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY flight_year, flight_month ORDER BY airline_code DESC))::int AS monthly_rank
FROM monthly
