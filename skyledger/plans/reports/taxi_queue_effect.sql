WITH taxiing AS MATERIALIZED (
    SELECT
        row_number() OVER () AS id, upper(origin) AS origin_code, taxiout,
        epoch(flightdate) / 60
            + CASE WHEN crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
                THEN crsdeptime // 100 * 60 + crsdeptime % 100 END
            + depdelay AS off_gate,
        off_gate + taxiout AS takeoff
    FROM flights WHERE origin IS NOT NULL AND taxiout > 0 AND off_gate IS NOT NULL
), queued AS (
    SELECT a.id, a.origin_code, a.taxiout, count(b.id) AS queue_length
    FROM taxiing a
    LEFT JOIN taxiing b ON b.origin_code = a.origin_code AND b.off_gate < a.off_gate AND b.takeoff > a.off_gate
    GROUP BY ALL
)
SELECT origin_code, queue_length, count(*) AS flights, avg(taxiout) AS avg_taxi_minutes FROM queued GROUP BY ALL
