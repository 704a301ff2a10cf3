WITH names AS (
    SELECT airline_code AS code, snapshot_date, max(airline_name) AS name FROM airline_snapshots GROUP BY ALL
)
SELECT
    upper(iata_code_reporting_airline) AS airline_code, coalesce(name, 'Unknown Airline') AS airline_name,
    count(*) AS flights, count(*) FILTER ((cancelled = 1 OR arrivaldelaygroups > 0) IS NOT TRUE) AS on_time_flights,
    min(flightdate) AS first_flightdate, max(flightdate) AS last_flightdate
FROM flights ASOF LEFT JOIN names ON code = upper(iata_code_reporting_airline) AND flightdate >= snapshot_date
GROUP BY ALL
