WITH legs AS (
    SELECT
        tail_number, flightdate, crsdeptime,
        max(upper(origin)) AS origin_code, max(arrdelayminutes) AS delay, max(lateaircraftdelay) AS inherited,
        (inherited > 0) IS TRUE AND crsdeptime > min(crsdeptime) OVER (PARTITION BY tail_number, flightdate) AS inherits
    FROM flights
    WHERE tail_number IS NOT NULL AND flightdate IS NOT NULL AND crsdeptime IS NOT NULL AND cancelled IS DISTINCT FROM 1
    GROUP BY 1, 2, 3
)
SELECT
    root.tail_number, root.flightdate, root.crsdeptime AS root_crsdeptime, root.origin_code AS root_origin,
    root.delay AS root_delay, count(*) AS later_legs, sum(leg.inherited) AS inherited_minutes
FROM (FROM legs WHERE inherits) leg ASOF JOIN (FROM legs WHERE NOT inherits) root
    ON leg.tail_number = root.tail_number AND leg.flightdate = root.flightdate AND leg.crsdeptime > root.crsdeptime
GROUP BY ALL
