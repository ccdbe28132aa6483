SELECT store, sensor_id,
       count(*) FILTER (deciding >= '2026-02-28') AS kept,
       count(*) FILTER (deciding < '2026-02-28') AS removed,
       min(deciding) FILTER (deciding >= '2026-02-28') AS oldest_kept
FROM (
    SELECT 'stream_data' AS store, sensor_id, ts_smp AS deciding FROM stream_data
    UNION ALL
    SELECT 'health_check', sensor_id, ts_ing FROM health_check
)
GROUP BY ALL
