WITH counts AS (
    UNPIVOT (
        SELECT year, month, count(*) AS row_count, count(COLUMNS(* EXCLUDE (year, month)))
        FROM flights GROUP BY year, month
    ) ON COLUMNS(* EXCLUDE (year, month, row_count)) INTO NAME column_name VALUE filled
), compared AS (
    SELECT
        a.*, sum(b.row_count) AS earlier_rows, sum(b.filled) AS earlier_filled,
        (a.filled + earlier_filled) / (a.row_count + earlier_rows) AS pooled
    FROM counts a LEFT JOIN counts b ON b.column_name = a.column_name AND (b.year, b.month) < (a.year, a.month)
    GROUP BY a.year, a.month, a.row_count, a.column_name, a.filled
)
SELECT
    year, month, column_name, row_count,
    filled / row_count AS filled_share, earlier_filled / earlier_rows AS earlier_share,
    (filled_share - earlier_share) / nullif(sqrt(pooled * (1 - pooled) * (1 / row_count + 1 / earlier_rows)), 0)
        AS z_score,
    (abs(z_score) > 5 AND abs(filled_share - earlier_share) >= 0.05) IS TRUE AS has_drifted
FROM compared
