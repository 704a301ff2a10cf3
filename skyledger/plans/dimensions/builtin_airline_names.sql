WITH carriers (airline_code, airline_name) AS (
    -- IATA codes and names of the US carriers that report to the feed.
    VALUES
        ('9E', 'Endeavor Air'), ('AA', 'American Airlines'), ('AS', 'Alaska Airlines'), ('B6', 'JetBlue Airways'),
        ('DL', 'Delta Air Lines'), ('F9', 'Frontier Airlines'), ('G4', 'Allegiant Air'), ('HA', 'Hawaiian Airlines'),
        ('MQ', 'Envoy Air'), ('NK', 'Spirit Airlines'), ('OH', 'PSA Airlines'), ('OO', 'SkyWest Airlines'),
        ('QX', 'Horizon Air'), ('UA', 'United Airlines'), ('WN', 'Southwest Airlines'), ('YV', 'Mesa Airlines'),
        ('YX', 'Republic Airways')
), flown AS (
    SELECT upper(iata_code_reporting_airline) AS airline_code, count(*) AS flights FROM flights GROUP BY 1
)
SELECT
    airline_code, coalesce(carriers.airline_name, 'Unknown Airline') AS airline_name,
    carriers.airline_name IS NOT NULL AS listed, airline_code IS NOT NULL AS is_carrier_flight,
    coalesce(flown.flights, 0) AS flights
FROM flown FULL JOIN carriers USING (airline_code)
