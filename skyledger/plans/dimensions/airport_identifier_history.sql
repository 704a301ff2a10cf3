WITH mentions (airport_code, flightdate, sequence_id, market_id) AS (
    SELECT upper(origin), flightdate, originairportseqid, origincitymarketid FROM flights
    UNION ALL
    SELECT upper(dest), flightdate, destairportseqid, destcitymarketid FROM flights
), daily AS (
    SELECT * FROM mentions WHERE COLUMNS(*) IS NOT NULL GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY airport_code, flightdate ORDER BY count(*) DESC, sequence_id, market_id) = 1
), changes AS (
    SELECT * FROM daily WINDOW days AS (PARTITION BY airport_code ORDER BY flightdate)
    QUALIFY [sequence_id, market_id] IS DISTINCT FROM lag([sequence_id, market_id]) OVER days
)
SELECT
    airport_code, sequence_id, market_id, flightdate AS effective_start_date,
    lead(flightdate) OVER (PARTITION BY airport_code ORDER BY flightdate) AS effective_end_date,
    effective_end_date IS NULL AS is_current
FROM changes
