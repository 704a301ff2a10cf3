WITH RECURSIVE routes AS (
    SELECT upper(origin) AS origin_code, upper(dest) AS destination_code, floor(distance + 0.5)::bigint AS nonstop_miles
    FROM flights WHERE upper(origin) <> upper(dest) AND cancelled IS DISTINCT FROM 1 AND distance >= 1
    GROUP BY 1, 2, distance
    QUALIFY row_number() OVER (PARTITION BY origin_code, destination_code ORDER BY count(*) DESC, distance) = 1
), best (origin_code, destination_code, miles, legs) USING KEY (origin_code, destination_code) AS (
    SELECT *, 1 FROM routes
    UNION ALL
    SELECT b.origin_code, r.destination_code, min(b.miles + r.nonstop_miles), min(b.legs) + 1
    FROM best b JOIN routes r ON r.origin_code = b.destination_code AND r.destination_code <> b.origin_code
    LEFT JOIN recurring.best known ON known.origin_code = b.origin_code AND known.destination_code = r.destination_code
    WHERE known.miles IS NULL OR b.miles + r.nonstop_miles < known.miles
    GROUP BY 1, 2
)
SELECT * FROM best LEFT JOIN routes USING (origin_code, destination_code)
