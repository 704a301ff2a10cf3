WITH files AS (
    SELECT
        file_name, count(*) AS lines,
        nullif(regexp_extract(file_name, '1987_present_(\d{4})_(\d{1,2})\.csv$', 1), '') AS y,
        nullif(regexp_extract(file_name, '1987_present_(\d{4})_(\d{1,2})\.csv$', 2), '') AS m
    FROM flight_lines GROUP BY file_name
)
SELECT
    file_name, if(y IS NULL, 'skipped', 'landed') AS status, y::int AS year, m::int AS month,
    'year=' || y || '/month=' || lpad(m, 2, '0') || '/' || file_name AS target_path,
    if(y IS NULL, NULL, lines) AS line_count
FROM files
