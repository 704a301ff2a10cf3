SELECT
    tail_number, flightdate AS last_flightdate, crsdeptime AS last_crsdeptime, upper(dest) AS last_airport,
    arrdelay AS last_arrdelay, count(*) OVER (PARTITION BY tail_number) AS rows_seen
FROM flights
WHERE tail_number || dest IS NOT NULL AND flightdate IS NOT NULL AND crsdeptime IS NOT NULL
    AND cancelled IS DISTINCT FROM 1
QUALIFY row_number() OVER (
    PARTITION BY tail_number
    ORDER BY flightdate DESC, crsdeptime DESC, year DESC, month DESC, last_airport DESC, arrdelay DESC
) = 1
