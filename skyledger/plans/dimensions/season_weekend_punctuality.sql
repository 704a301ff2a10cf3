SELECT
    year(day)::int AS year_number,
    CASE
        WHEN month(day) IN (12, 1, 2) THEN 'Winter' WHEN month(day) <= 4 THEN 'Spring'
        WHEN month(day) <= 7 THEN 'Summer' WHEN month(day) <= 11 THEN 'Monsoon'
    END AS season_weather,
    isodow(day) > 5 AS weekend_flag, upper(iata_code_reporting_airline) AS airline_code, count(*) AS flights,
    avg(((cancelled = 1 OR arrivaldelaygroups > 0) IS NOT TRUE)::int) AS on_time_share,
    sum(coalesce(weatherdelay, 0)) AS weather_minutes
FROM (SELECT *, if(year(flightdate) IN (2021, 2022), flightdate, NULL) AS day FROM flights) GROUP BY ALL
