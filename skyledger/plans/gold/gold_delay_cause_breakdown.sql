-- Doubles go through text to be rounded half up on their shortest decimal form.
SELECT
    year(flightdate)::int AS flight_year, month(flightdate)::int AS flight_month,
    upper(iata_code_reporting_airline) AS airline_code,
    round((sum(arrdelayminutes))::varchar::decimal(38, 18), 2)::double AS total_minutes_delayed,
    round((sum(weatherdelay))::varchar::decimal(38, 18), 2)::double AS total_weather_delayed_minutes,
    round((sum(carrierdelay))::varchar::decimal(38, 18), 2)::double AS total_carrier_delayed_minutes,
    round((sum(securitydelay))::varchar::decimal(38, 18), 2)::double AS total_security_delayed_minutes,
    round((sum(lateaircraftdelay))::varchar::decimal(38, 18), 2)::double AS total_late_aircraft_delayed_minutes,
    round((total_weather_delayed_minutes / nullif(total_minutes_delayed, 0) * 100)::varchar::decimal(38, 18), 2)::double
        AS weather_delay_percentage,
    round((total_carrier_delayed_minutes / nullif(total_minutes_delayed, 0) * 100)::varchar::decimal(38, 18), 2)::double
        AS carrier_delay_percentage,
    round((total_security_delayed_minutes / nullif(total_minutes_delayed, 0) * 100)::varchar::decimal(38, 18),
        2)::double
        AS security_delay_percentage,
    round((total_late_aircraft_delayed_minutes / nullif(total_minutes_delayed, 0) * 100)::varchar::decimal(38, 18),
        2)::double
        AS late_aircraft_delay_percentage
FROM flights WHERE arrdelayminutes > 0 AND cancelled IS DISTINCT FROM 1 GROUP BY 1, 2, 3
