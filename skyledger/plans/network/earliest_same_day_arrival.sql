WITH RECURSIVE timetable AS (
    SELECT
        flightdate, upper(origin) AS origin_code, upper(dest) AS destination_code,
        CASE WHEN crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
            THEN crsdeptime // 100 * 60 + crsdeptime % 100 END AS dep,
        CASE WHEN crsarrtime BETWEEN 0 AND 2400 AND crsarrtime % 100 < 60
            THEN crsarrtime // 100 * 60 + crsarrtime % 100 END AS arr
    FROM flights WHERE upper(origin) <> upper(dest) AND cancelled IS DISTINCT FROM 1 AND flightdate IS NOT NULL
        AND arr > dep
), journeys (flightdate, start_code, airport_code, arrival_minute, legs) AS (
    SELECT flightdate, origin_code, destination_code, arr, 1 FROM timetable
    WHERE origin_code = (SELECT origin_code FROM timetable GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION
    SELECT j.flightdate, start_code, destination_code, arr, legs + 1
    FROM journeys j
    JOIN timetable t ON t.flightdate = j.flightdate AND origin_code = airport_code AND dep >= arrival_minute + 45
)
SELECT * FROM journeys WHERE airport_code <> start_code
QUALIFY row_number() OVER (PARTITION BY flightdate, airport_code ORDER BY arrival_minute, legs) = 1
