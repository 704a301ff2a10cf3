WITH routes AS (
    SELECT
        upper(iata_code_reporting_airline) AS airline_code, upper(origin) AS origin_code,
        upper(dest) AS destination_code,
        count(*) AS late_flights, sum(arrdelayminutes) AS late_minutes
    FROM flights WHERE airline_code || origin || dest IS NOT NULL AND arrdelayminutes > 0
        AND cancelled IS DISTINCT FROM 1
    GROUP BY ALL
)
SELECT
    airline_code, (row_number() OVER worst)::int AS position, origin_code, destination_code, late_flights, late_minutes,
    sum(late_minutes) OVER worst / sum(late_minutes) OVER (PARTITION BY airline_code) AS cumulative_share
FROM routes
WINDOW worst AS (PARTITION BY airline_code ORDER BY late_minutes DESC, origin_code, destination_code)
QUALIFY position <= 10
