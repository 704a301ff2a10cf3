WITH domestic AS (
    SELECT * FROM airports WHERE country = 'US' AND iata <> ''
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY code, city, elevation, icao, lat, lon, name, state, tz) = 1
), located AS (
    SELECT origin, dest, distance, round(2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    )), 5) AS great_circle_km
    FROM flights JOIN domestic a ON a.iata = origin JOIN domestic b ON b.iata = dest
)
SELECT
    origin, dest, great_circle_km, count(*) AS flights, count(*) - count(distance) AS missing_distance,
    count(*) FILTER (abs(distance * 1.609344 - great_circle_km) > 0.05 * great_circle_km) AS suspect_distance
FROM located WHERE origin <> dest AND great_circle_km IS NOT NULL GROUP BY 1, 2, 3
