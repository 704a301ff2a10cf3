WITH covered AS (
    SELECT upper(iata_code_reporting_airline) AS airline_code, (
        SELECT count(*) FROM airline_versions v
        WHERE v.airline_code = upper(f.iata_code_reporting_airline)
            AND effective_start_date <= flightdate AND (effective_end_date IS NULL OR effective_end_date > flightdate)
    ) AS versions
    FROM flights f
)
SELECT
    airline_code, count(*) AS flights, count(*) FILTER (versions = 0) AS uncovered,
    count(*) FILTER (versions = 1) AS covered_once, count(*) FILTER (versions > 1) AS covered_many,
    (SELECT count(*) FROM airline_versions v WHERE v.airline_code = c.airline_code AND is_current) AS current_versions
FROM covered c GROUP BY airline_code
