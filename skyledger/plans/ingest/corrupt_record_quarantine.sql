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
    file_name, line_no, year, month,
    array_to_string([year::varchar, cells[2], month::varchar] || cells[4:110], ',') AS corrupt_record
FROM split WHERE line_no > 1 AND line <> '' AND cells[11] IS NULL
