WITH names AS (
    SELECT airline_code, snapshot_date, coalesce(max(airline_name), 'Unknown Airline') AS airline_name
    FROM airline_snapshots WHERE airline_code IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM names
    QUALIFY airline_name IS DISTINCT FROM lag(airline_name) OVER (PARTITION BY airline_code ORDER BY snapshot_date)
)
SELECT
    airline_code, airline_name, snapshot_date AS effective_start_date,
    lead(snapshot_date) OVER (PARTITION BY airline_code ORDER BY snapshot_date) AS effective_end_date,
    effective_end_date IS NULL AS is_current
FROM changes
