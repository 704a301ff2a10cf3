WITH flagged AS (
    SELECT [
        flightdate IS NULL, reporting_airline IS NULL, origin IS NULL, dest IS NULL, depdelay IS NULL,
        (origin = dest) IS TRUE, originstate IS NOT NULL AND deststate IS NOT NULL
    ] AS flags
    FROM flights
)
SELECT
    list_sum(flags::int[])::int AS total_null_count, if(total_null_count <= 2, 'VALID', 'INVALID') AS is_data_clean,
    count(*) AS row_count,
    count(*) FILTER (flags[1]) AS flightdate_null,
    count(*) FILTER (flags[2]) AS reporting_airline_null,
    count(*) FILTER (flags[3]) AS origin_null,
    count(*) FILTER (flags[4]) AS dest_null,
    count(*) FILTER (flags[5]) AS dep_delay_flag,
    count(*) FILTER (flags[6]) AS same_origin_destination,
    count(*) FILTER (flags[7]) AS is_domestic_flag
FROM flagged GROUP BY 1
