WITH shares AS (
    SELECT
        year(flightdate)::int AS flight_year,
        least(upper(origin), upper(dest)) AS airport_a, greatest(upper(origin), upper(dest)) AS airport_b,
        upper(iata_code_reporting_airline) AS airline_code, count(*) AS n,
        n / sum(n) OVER (PARTITION BY flight_year, airport_a, airport_b) AS share
    FROM flights WHERE upper(origin) <> upper(dest) AND flightdate IS NOT NULL AND airline_code IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT
    flight_year, airport_a, airport_b, sum(n)::bigint AS flights, count(*) AS airlines,
    first(airline_code ORDER BY n DESC, airline_code) AS leading_airline,
    max(share) AS leading_share, sum(share * share) AS concentration
FROM shares GROUP BY ALL
