WITH codes AS (
    SELECT 'origin' AS side, origin AS code FROM flights UNION ALL SELECT 'dest', dest FROM flights
), domestic AS (
    SELECT iata FROM airports WHERE country = 'US' AND iata <> ''
)
SELECT side, code, CASE
    WHEN coalesce(trim(code, ' '), '') = '' THEN 'missing'
    WHEN upper(trim(code, ' ')) IN (SELECT iata FROM domestic) THEN 'spelling'
    WHEN upper(trim(code, ' ')) IN (SELECT iata FROM airports) THEN 'not_domestic'
    ELSE 'unlisted'
END AS reason, count(*) AS flights
FROM codes ANTI JOIN domestic ON iata = code GROUP BY side, code
