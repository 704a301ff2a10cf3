WITH split AS (
    SELECT
        file_name, line_no, line,
        regexp_extract(file_name, '_(\d{4})_(\d{1,2})\.csv$', 1)::int AS year,
        regexp_extract(file_name, '_(\d{4})_(\d{1,2})\.csv$', 2)::int AS month,
        [nullif(replace(cell, '"', ''), '') FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)]
            AS cells
    FROM flight_lines
    WHERE regexp_matches(file_name, '1987_present_\d{4}_\d{1,2}\.csv$')
)
SELECT
    year, month, count(DISTINCT file_name) AS files, count(*) AS row_count,
    count(*) - count(try_cast(regexp_extract(cells[6], '^\d{4}-\d\d-\d\d$') AS date)) AS undated_rows,
    sum(try_cast(regexp_extract(cells[55], '^-?\d+(\.\d+)?$') AS double)) AS total_distance
FROM split WHERE line_no > 1 AND line <> '' GROUP BY ALL
