SELECT
    file_name, sum(strlen(line) + 1) / 1048576 AS size_mib,
    count(*) - 1 AS row_count, count(*) - 1 > 400000 AS looks_good
FROM flight_lines GROUP BY file_name
