WITH legs AS (
    SELECT
        tail_number, flightdate, crsdeptime, upper(origin) AS origin_code, upper(dest) AS airport_code,
        CASE WHEN deptime BETWEEN 0 AND 2400 AND deptime % 100 < 60
            THEN deptime // 100 * 60 + deptime % 100 END AS leaves,
        CASE WHEN arrtime BETWEEN 0 AND 2400 AND arrtime % 100 < 60
            THEN arrtime // 100 * 60 + arrtime % 100 END AS lands
    FROM flights
    WHERE tail_number IS NOT NULL AND flightdate IS NOT NULL AND crsdeptime IS NOT NULL AND cancelled IS DISTINCT FROM 1
    QUALIFY row_number() OVER (
        PARTITION BY tail_number, flightdate, crsdeptime
        ORDER BY year DESC, month DESC, deptime DESC, arrtime DESC, origin_code DESC, airport_code DESC
    ) = 1
), pairs AS (
    SELECT a.airport_code, (a.airport_code = b.origin_code) IS TRUE AS turn,
        if(turn, (b.leaves - a.lands + 1440) % 1440, NULL) AS ground
    FROM legs a
    ASOF JOIN legs b ON a.tail_number = b.tail_number AND a.flightdate = b.flightdate AND a.crsdeptime < b.crsdeptime
)
SELECT
    airport_code, count(*) FILTER (turn) AS turns, count(*) FILTER (NOT turn) AS breaks,
    count(ground) AS timed_turns, avg(ground) AS avg_ground_minutes, min(ground) AS min_ground_minutes
FROM pairs WHERE airport_code IS NOT NULL GROUP BY ALL
