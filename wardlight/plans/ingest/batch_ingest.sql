-- uses: hot_vitals_upsert, health_log_write, warehouse_append, packet_quarantine
WITH stored AS (
    SELECT 'hot' AS store, sensor_id, ts_ing, ts_smp, list_count([hr, "temp", spo2, battery]) AS n
    FROM hot_vitals_upsert
    UNION ALL
    SELECT 'health', sensor_id, ts_ing, ts_smp, list_count([hr, "temp", spo2, battery])
    FROM health_log_write
    UNION ALL
    SELECT 'warehouse', sensor_id, ts_ing, ts_smp, list_count([value]) FROM warehouse_append
    UNION ALL
    SELECT 'quarantine', NULL, ts_ing, NULL, 0 FROM packet_quarantine
)
SELECT store, sensor_id, ts_ing::DATE AS ing_date, count(*) AS row_count,
       sum(n)::BIGINT AS value_count, max(ts_smp) AS last_ts_smp
FROM stored
GROUP BY ALL
