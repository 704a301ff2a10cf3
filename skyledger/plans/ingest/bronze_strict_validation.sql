WITH split AS (
    SELECT
        file_name, line_no, line,
        regexp_extract(file_name, '_(\d{4})_(\d{1,2})\.csv$', 1)::int AS year,
        regexp_extract(file_name, '_(\d{4})_(\d{1,2})\.csv$', 2)::int AS month,
        [nullif(replace(cell, '"', ''), '') FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)]
            AS cells
    FROM flight_lines
    WHERE regexp_matches(file_name, '1987_present_\d{4}_\d{1,2}\.csv$')
), kinds AS (
    SELECT list(column_type) AS kinds FROM (DESCRIBE flights)
), cells AS (
    SELECT file_name, line_no, len(cells) AS width, unnest(cells) AS cell, unnest((SELECT kinds FROM kinds)) AS kind
    FROM split WHERE line_no > 1 AND line <> ''
), lines AS (
    SELECT file_name, line_no, bool_and(width = 110 AND CASE
        WHEN cell IS NULL THEN true
        WHEN kind = 'DOUBLE' THEN regexp_full_match(cell, '-?\d+(\.\d+)?')
        WHEN kind = 'INTEGER' THEN regexp_full_match(cell, '-?\d+(\.0+)?') AND try_cast(cell AS int) IS NOT NULL
        WHEN kind = 'BIGINT' THEN regexp_full_match(cell, '-?\d+(\.0+)?') AND try_cast(cell AS bigint) IS NOT NULL
        WHEN kind = 'DATE' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS date) IS NOT NULL
        ELSE true
    END) AS sound
    FROM cells GROUP BY ALL
)
SELECT
    file_name, count(line_no) AS data_lines, count(*) FILTER (NOT sound) AS malformed_lines,
    min(line_no) FILTER (NOT sound) AS first_bad_line, malformed_lines = 0 AS accepted
FROM (SELECT DISTINCT file_name FROM split) LEFT JOIN lines USING (file_name)
GROUP BY file_name
