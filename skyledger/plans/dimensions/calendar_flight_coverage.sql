WITH days AS (
    SELECT unnest(generate_series(
        make_date(least(year(min(flightdate)), 2021), 1, 1),
        make_date(greatest(year(max(flightdate)), 2022), 12, 31),
        INTERVAL 1 DAY
    ))::date AS full_date
    FROM flights
)
SELECT
    full_date, year(full_date)::int AS year_number, month(full_date)::int AS month_number,
    strftime(full_date, '%b') AS month_name, isodow(full_date)::int AS day_of_week_number,
    strftime(full_date, '%a') AS day_of_week_name, quarter(full_date)::int AS quarter_number,
    isodow(full_date) > 5 AS weekend_flag,
    CASE
        WHEN month(full_date) IN (12, 1, 2) THEN 'Winter' WHEN month(full_date) <= 4 THEN 'Spring'
        WHEN month(full_date) <= 7 THEN 'Summer' WHEN month(full_date) <= 11 THEN 'Monsoon'
    END AS season_weather,
    strftime(full_date, '%Y-%m') AS year_month, (SELECT count(*) FROM flights WHERE flightdate = full_date) AS flights
FROM days
