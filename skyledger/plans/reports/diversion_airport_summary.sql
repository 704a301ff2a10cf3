WITH landings (dest, n, airport, takeoff, minutes) AS (
    SELECT dest, 1, div1airport, div1wheelsoff, div1totalgtime FROM flights
    UNION ALL SELECT dest, 2, div2airport, div2wheelsoff, div2totalgtime FROM flights
    UNION ALL SELECT dest, 3, div3airport, div3wheelsoff, div3totalgtime FROM flights
    UNION ALL SELECT dest, 4, div4airport, div4wheelsoff, div4totalgtime FROM flights
    UNION ALL SELECT dest, 5, div5airport, div5wheelsoff, div5totalgtime FROM flights
)
SELECT
    upper(dest) AS destination_code, upper(airport) AS diversion_code, count(*) AS landings,
    count(*) FILTER (n = 1) AS first_landings, count(takeoff) AS continued, avg(minutes) AS avg_ground_minutes
FROM landings WHERE airport IS NOT NULL GROUP BY ALL
