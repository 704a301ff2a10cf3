WITH profiles AS (
    SELECT {
        kind: any_value(typeof(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*)),
        kinds: count(DISTINCT COLUMNS(*)),
        low: min(COLUMNS(*))::varchar, high: max(COLUMNS(*))::varchar, longest: max(length(COLUMNS(*)::varchar))
    }
    FROM flights
)
SELECT
    column_name, p.total AS row_count, p.total - p.filled AS null_count, p.kinds AS distinct_count,
    if(p.kind IN ('VARCHAR', 'DATE'), NULL, p.low)::double AS min_number,
    if(p.kind IN ('VARCHAR', 'DATE'), NULL, p.high)::double AS max_number,
    if(p.kind = 'VARCHAR', p.longest, NULL)::int AS max_length
FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE p)
