WITH names AS (
    SELECT file_name AS name, 'csv' AS kind FROM flight_lines UNION SELECT archive_name, 'zip' FROM flight_archives
), parsed AS (
    SELECT kind, regexp_extract(name, '(?s)^(.*)1987_present_(\d{4})_(\d{1,2})\.(csv|zip)$', ['feed', 'y', 'm', 'ext'])
        AS p
    FROM names
), proper AS (
    SELECT kind, p.feed AS feed, try_cast(p.y AS int) AS year, try_cast(p.m AS int) AS month FROM parsed
    WHERE p.ext = kind
), missing AS (
    SELECT feed, 2022 AS year, unnest([1, 2, 3]) AS month FROM proper
    EXCEPT SELECT feed, year, month FROM proper WHERE kind = 'csv'
)
SELECT *, (feed, year, month) IN (SELECT (feed, year, month) FROM proper WHERE kind = 'zip') AS archive_waiting
FROM missing
