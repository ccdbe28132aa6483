-- uses: warehouse_append
SELECT sensor_id, min(ts_smp) AS start_ts, max(ts_smp) AS end_ts, count(*) AS readings
FROM (
    SELECT *, flag_type_code = 0 AND value > 40 AS high,
           count(*) FILTER (NOT high) OVER (
               PARTITION BY sensor_id ORDER BY ts_smp, ts_ing, seq
           ) AS run
    FROM warehouse_append
    WHERE modality = 'temp'
)
WHERE high
GROUP BY sensor_id, run
HAVING readings >= 3
