SELECT
    upper(iata_code_reporting_airline) AS airline_code, upper(origin) AS origin_code, upper(dest) AS destination_code,
    count(*) AS flights,
    list_sort(list(actualelapsedtime))[(count(*) + 1) // 2] AS p50_minutes,
    list_sort(list(actualelapsedtime))[(9 * count(*) + 9) // 10] AS p90_minutes,
    avg(crselapsedtime) AS avg_scheduled_minutes,
    avg((actualelapsedtime <= crselapsedtime)::int) AS within_schedule_share
FROM flights WHERE airline_code || origin || dest IS NOT NULL AND actualelapsedtime + crselapsedtime IS NOT NULL
GROUP BY ALL
