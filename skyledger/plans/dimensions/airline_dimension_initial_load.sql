WITH stage AS (
    SELECT
        airline_code,
        coalesce((
            SELECT max(airline_name) FROM airline_snapshots s
            WHERE s.airline_code = f.airline_code AND snapshot_date = (SELECT max(snapshot_date) FROM airline_snapshots)
        ), 'Unknown Airline') AS airline_name,
        NULL::varchar AS airport_name, NULL::varchar AS carrier_plane, airline_code IS NOT NULL AS is_carrier_flight,
        DATE '2023-01-01' AS effective_start_date, NULL::date AS effective_end_date, true AS is_current
    FROM (SELECT DISTINCT upper(iata_code_reporting_airline) AS airline_code FROM flights) f
)
SELECT * FROM stage
