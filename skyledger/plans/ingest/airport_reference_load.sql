WITH edition AS (
    SELECT
        item ->> 'code' AS code, item ->> 'city' AS city, item ->> 'country' AS country,
        try_cast((item -> 'elevation')::varchar AS bigint) AS elevation,
        item ->> 'iata' AS iata, item ->> 'icao' AS icao,
        try_cast((item -> 'lat')::varchar AS double) AS lat, try_cast((item -> 'lon')::varchar AS double) AS lon,
        item ->> 'name' AS name, item ->> 'state' AS state, item ->> 'tz' AS tz
    FROM (SELECT unnest(json_extract(try_cast(content AS json), '$[*]')) AS item FROM airport_files)
)
SELECT * FROM edition WHERE country = 'US'
