WITH sizes AS (
    SELECT year, month, row_number() OVER (ORDER BY year DESC, month DESC) = 1 AS reloaded, count(*) AS rows_before
    FROM flights GROUP BY year, month
), kept AS (
    SELECT DISTINCT * FROM flights JOIN sizes USING (year, month) WHERE reloaded
    UNION ALL
    SELECT * FROM flights JOIN sizes USING (year, month) WHERE NOT reloaded
)
SELECT year, month, reloaded, rows_before, count(*) AS rows_after, sum(distance) AS total_distance
FROM kept GROUP BY ALL
