WITH RECURSIVE links AS (
    SELECT DISTINCT upper(iata_code_reporting_airline) AS airline_code, upper(origin) AS origin_code,
        upper(dest) AS stop
    FROM flights WHERE upper(origin) <> upper(dest) AND cancelled IS DISTINCT FROM 1 AND airline_code IS NOT NULL
), reach (airline_code, origin_code, stop, legs) USING KEY (airline_code, origin_code, stop) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.airline_code, r.origin_code, l.stop, r.legs + 1
    FROM reach r JOIN links l ON l.airline_code = r.airline_code AND l.origin_code = r.stop AND l.stop <> r.origin_code
    ANTI JOIN recurring.reach known
        ON known.airline_code = r.airline_code AND known.origin_code = r.origin_code AND known.stop = l.stop
)
SELECT
    airline_code, origin_code, legs, count(*) AS airports,
    (sum(count(*)) OVER (PARTITION BY airline_code, origin_code ORDER BY legs))::bigint AS airports_within
FROM reach GROUP BY 1, 2, 3
