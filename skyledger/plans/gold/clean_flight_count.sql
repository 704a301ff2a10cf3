SELECT count(*) AS total_flights,
    count(*) FILTER ((cancelled = 1 OR arrivaldelaygroups > 0) IS NOT TRUE) AS clean_flights
FROM flights
