SELECT
    upper(iata_code_reporting_airline) AS airline_code, count(DISTINCT iata_code_reporting_airline) AS spellings,
    count(*) AS flights, count(DISTINCT tail_number) AS aircraft, count(DISTINCT upper(origin)) AS origins,
    min(flightdate) AS first_flightdate, max(flightdate) AS last_flightdate
FROM flights GROUP BY ALL
