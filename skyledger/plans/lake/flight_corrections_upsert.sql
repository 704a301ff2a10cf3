WITH marked AS (
    SELECT *, flightdate::varchar || reporting_airline || flight_number_reporting_airline || origin || dest IS NULL
        AS bad
    FROM flights
), winners AS (
    SELECT year, month, (flightdate, reporting_airline, flight_number_reporting_airline, origin, dest) AS flight,
        [cancelled, depdelay, arrdelay] AS outcome
    FROM marked WHERE NOT bad
    QUALIFY row_number() OVER (PARTITION BY flight, year, month
        ORDER BY cancelled DESC, depdelay DESC, arrdelay DESC) = 1
), compared AS (
    SELECT *, lag(outcome) OVER (PARTITION BY flight ORDER BY year, month) AS stored FROM winners
), changes AS (
    SELECT
        year, month, count(*) FILTER (stored IS NULL) AS new_keys,
        count(stored) FILTER (stored IS DISTINCT FROM outcome) AS changed_keys,
        count(stored) FILTER (stored IS NOT DISTINCT FROM outcome) AS equal_keys
    FROM compared GROUP BY ALL
)
SELECT
    year, month, received, rejected,
    coalesce(new_keys, 0) AS inserted, coalesce(changed_keys, 0) AS updated, coalesce(equal_keys, 0) AS unchanged,
    (sum(inserted) OVER (ORDER BY year, month))::bigint AS table_rows
FROM (SELECT year, month, count(*) AS received, count(*) FILTER (bad) AS rejected FROM marked GROUP BY ALL)
LEFT JOIN changes USING (year, month)
