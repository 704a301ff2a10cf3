SELECT
    year(flightdate)::int AS flight_year, upper(iata_code_reporting_airline) AS airline_code,
    CASE
        WHEN cancelled = 1 THEN 'Cancelled'
        WHEN arrdelayminutes < 0 THEN 'Early'
        WHEN arrdelayminutes BETWEEN 0 AND 14 THEN 'On Time'
        WHEN arrdelayminutes BETWEEN 15 AND 44 THEN 'Minor Delay'
        WHEN arrdelayminutes BETWEEN 45 AND 120 THEN 'Major Delay'
        WHEN arrdelayminutes > 120 THEN 'Severe Delay'
    END AS bucket,
    count(*) AS flights, count(*) / sum(count(*)) OVER (PARTITION BY flight_year, airline_code) AS share
FROM flights GROUP BY 1, 2, 3
