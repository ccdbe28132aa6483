-- uses: run_ids
SELECT sensor_id, min(ts_smp) AS start_ts, max(ts_smp) AS end_ts, count(*) AS readings
FROM run_ids
GROUP BY sensor_id, block_id
