-- uses: sustained_fever_episodes, late_label_merge
SELECT e.sensor_id, start_ts, end_ts, count(label) AS label_count,
       CASE max(label) WHEN 1 THEN 'shock' WHEN 0 THEN 'no_shock' ELSE 'unlabelled' END AS outcome,
       min(ts_smp) FILTER (label = 1) AS first_shock_ts,
       (epoch_us(first_shock_ts) - epoch_us(start_ts)) / 1e6 AS lead_s
FROM (SELECT DISTINCT sensor_id, start_ts, end_ts FROM sustained_fever_episodes) e
LEFT JOIN late_label_merge l
    ON l.sensor_id = e.sensor_id AND ts_smp BETWEEN start_ts AND start_ts + INTERVAL 24 HOUR
GROUP BY e.sensor_id, start_ts, end_ts
