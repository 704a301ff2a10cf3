WITH domestic AS (
    SELECT * FROM airports WHERE country = 'US' AND iata <> ''
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY code, city, elevation, icao, lat, lon, name, state, tz) = 1
), pairs AS (
    SELECT a.iata AS destination_code, b.iata AS alternate_code, round(2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    )), 5) AS distance_km
    FROM domestic a JOIN domestic b ON a.iata <> b.iata
    WHERE a.iata IN (SELECT upper(dest) FROM flights) AND distance_km IS NOT NULL
)
SELECT
    destination_code,
    (row_number() OVER (PARTITION BY destination_code ORDER BY distance_km, alternate_code))::int AS position,
    alternate_code, distance_km, (SELECT count(*) FROM flights WHERE upper(dest) = alternate_code) AS alternate_arrivals
FROM pairs QUALIFY position <= 3
