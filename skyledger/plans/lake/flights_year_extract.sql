SELECT
    month, count(*) AS row_count, min(flightdate) AS first_flightdate, max(flightdate) AS last_flightdate,
    count(*) FILTER (year(flightdate) <> 2021) AS other_year_rows
FROM flights WHERE year = 2021 GROUP BY month
