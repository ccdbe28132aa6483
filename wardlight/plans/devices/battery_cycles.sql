-- uses: reading_steps
SELECT sensor_id, min(ts_smp) AS start_ts, max(ts_smp) AS end_ts, count(*) AS readings,
       arg_min(value, ts_smp) AS start_level, arg_max(value, ts_smp) AS end_level,
       (start_level - end_level) * 3.6e9 / nullif(epoch_us(end_ts) - epoch_us(start_ts), 0)
           AS drain_per_hour
FROM (
    SELECT *, count(*) FILTER (
        value - previous_value > 5 OR ts_smp - previous_ts > INTERVAL 2 HOUR
    ) OVER (PARTITION BY sensor_id ORDER BY ts_smp) AS run
    FROM reading_steps
    WHERE modality = 'battery'
)
GROUP BY sensor_id, run
