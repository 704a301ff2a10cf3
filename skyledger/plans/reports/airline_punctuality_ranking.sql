WITH monthly AS (
    SELECT
        date_trunc('month', flightdate) AS period, upper(iata_code_reporting_airline) AS airline_code,
        count(*) AS flights,
        count(*) FILTER ((cancelled = 1 OR arrivaldelaygroups > 0) IS NOT TRUE) / count(*) AS on_time_share
    FROM flights WHERE flightdate IS NOT NULL AND airline_code IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, (SELECT 1 + count(*) FROM monthly b WHERE b.period = a.period AND b.on_time_share > a.on_time_share)::int
        AS place
    FROM monthly a
)
SELECT
    year(a.period)::int AS flight_year, month(a.period)::int AS flight_month, a.airline_code, a.flights,
    a.on_time_share,
    a.place AS punctuality_rank, b.place AS previous_rank, b.place - a.place AS places_gained
FROM ranked a LEFT JOIN ranked b ON b.airline_code = a.airline_code AND b.period = a.period - INTERVAL 1 MONTH
