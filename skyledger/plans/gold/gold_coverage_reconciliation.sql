WITH marked AS (
    SELECT
        *, arrdelayminutes > 0 AND cancelled IS DISTINCT FROM 1 AS late,
        upper(origin) IN (SELECT iata FROM airports WHERE country = 'US' AND iata <> '') AS listed
    FROM flights
)
SELECT
    year(flightdate)::int AS flight_year, month(flightdate)::int AS flight_month,
    count(*) AS silver_rows, count(*) FILTER (listed) AS airport_rows, silver_rows - airport_rows AS dropped_rows,
    coalesce(sum(arrdelayminutes) FILTER (late), 0) AS late_minutes,
    coalesce(sum(list_sum([weatherdelay, carrierdelay, securitydelay, lateaircraftdelay])) FILTER (late), 0)
        AS listed_cause_minutes,
    coalesce(sum(nasdelay) FILTER (late), 0) AS airspace_minutes,
    late_minutes - listed_cause_minutes - airspace_minutes AS unexplained_minutes
FROM marked GROUP BY 1, 2
