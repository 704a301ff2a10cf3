WITH edition AS (
    SELECT
        item ->> 'code' AS code, item ->> 'city' AS city, item ->> 'country' AS country,
        try_cast((item -> 'elevation')::varchar AS bigint) AS elevation,
        item ->> 'iata' AS iata, item ->> 'icao' AS icao,
        try_cast((item -> 'lat')::varchar AS double) AS lat, try_cast((item -> 'lon')::varchar AS double) AS lon,
        item ->> 'name' AS name, item ->> 'state' AS state, item ->> 'tz' AS tz
    FROM (SELECT unnest(json_extract(try_cast(content AS json), '$[*]')) AS item FROM airport_files)
), sides AS (
    SELECT * FROM (SELECT *, true AS is_new FROM edition UNION ALL SELECT *, false FROM airports)
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, is_new
        ORDER BY city, country, elevation, iata, icao, lat, lon, name, state, tz) = 1
)
SELECT * EXCLUDE (is_new), CASE
    WHEN count(*) OVER (PARTITION BY code) = 1 THEN if(is_new, 'inserted', 'kept')
    WHEN count(*) OVER (PARTITION BY code, city, country, elevation, iata, icao, lat, lon, name, state, tz) = 2
        THEN 'unchanged'
    ELSE 'updated'
END AS action
FROM sides QUALIFY is_new = max(is_new) OVER (PARTITION BY code)
