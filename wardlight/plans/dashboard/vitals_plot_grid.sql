-- uses: masked_vitals_series
WITH sampled AS (
    SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, ts_smp) AS slot_start, count(*) AS n,
           avg(hr) AS hr_mean, avg("temp") AS temp_mean, avg(spo2) AS spo2_mean
    FROM masked_vitals_series
    WHERE ts_smp::DATE = '2026-02-28'
    GROUP BY ALL
), troubled AS (
    SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, ts_ing) AS slot_start, count(*) AS n
    FROM health_check
    WHERE ts_ing::DATE = '2026-02-28'
    GROUP BY ALL
), grid AS (
    SELECT sensor_id, unnest(
        range(TIMESTAMPTZ '2026-02-28', TIMESTAMPTZ '2026-03-01', INTERVAL 15 MINUTE)
    ) AS slot_start
    FROM (SELECT sensor_id FROM sampled UNION SELECT sensor_id FROM troubled)
)
SELECT sensor_id, slot_start, coalesce(s.n, 0) AS samples, coalesce(t.n, 0) AS health_events,
       hr_mean, temp_mean, spo2_mean,
       CASE WHEN t.n > 0 THEN 'degraded' WHEN s.n > 0 THEN 'ok' ELSE 'no_data' END AS state
FROM grid
LEFT JOIN sampled s USING (sensor_id, slot_start)
LEFT JOIN troubled t USING (sensor_id, slot_start)
