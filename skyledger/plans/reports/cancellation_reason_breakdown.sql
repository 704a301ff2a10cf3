WITH labelled AS (
    SELECT
        year(flightdate)::int AS flight_year, month(flightdate)::int AS flight_month,
        upper(iata_code_reporting_airline) AS airline_code, cancelled,
        MAP {'A': 'Carrier', 'B': 'Weather', 'C': 'National_Security', 'D': 'Security_Concern'}[cancellationcode]
            AS cancellation_reason,
        count(*) OVER airline_month AS all_flights, count(*) FILTER (cancelled = 1) OVER airline_month AS all_cancelled
    FROM flights WINDOW airline_month AS (PARTITION BY flight_year, flight_month, airline_code)
)
SELECT
    flight_year, flight_month, airline_code, cancellation_reason, count(*) AS cancellations,
    count(*) / max(all_cancelled) AS share_of_cancellations, count(*) / max(all_flights) AS share_of_flights
FROM labelled WHERE cancelled = 1 GROUP BY ALL
