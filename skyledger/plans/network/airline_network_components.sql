WITH RECURSIVE links AS (
    SELECT DISTINCT
        year(flightdate)::int AS flight_year, upper(iata_code_reporting_airline) AS airline_code,
        unnest([upper(origin), upper(dest)]) AS airport_code, unnest([upper(dest), upper(origin)]) AS other
    FROM flights
    WHERE upper(origin) <> upper(dest) AND cancelled IS DISTINCT FROM 1 AND flightdate IS NOT NULL
        AND airline_code IS NOT NULL
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.flight_year, r.airline_code, r.airport_code, l.other
    FROM reach r
    JOIN links l ON l.flight_year = r.flight_year AND l.airline_code = r.airline_code AND l.airport_code = r.other
)
SELECT flight_year, airline_code, airport_code, min(other) AS component, count(*) AS component_size
FROM reach GROUP BY ALL
