WITH domestic AS (
    SELECT * FROM airports WHERE country = 'US' AND iata <> ''
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY code, city, elevation, icao, lat, lon, name, state, tz) = 1
)
SELECT
    year, month,
    CASE
        WHEN cancelled = 1 THEN 'Cancelled'
        WHEN arrdelayminutes < 0 THEN 'Early'
        WHEN arrdelayminutes BETWEEN 0 AND 14 THEN 'On Time'
        WHEN arrdelayminutes BETWEEN 15 AND 44 THEN 'Minor Delay'
        WHEN arrdelayminutes BETWEEN 45 AND 120 THEN 'Major Delay'
        WHEN arrdelayminutes > 120 THEN 'Severe Delay'
    END AS bucket,
    count(*) AS flights, count(a.lat + a.lon + b.lat + b.lon) AS located_flights,
    sum(round(2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    )), 5)) AS total_km
FROM flights LEFT JOIN domestic a ON a.iata = origin LEFT JOIN domestic b ON b.iata = dest GROUP BY ALL
