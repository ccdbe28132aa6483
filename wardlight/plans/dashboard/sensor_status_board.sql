-- uses: masked_vitals_series
WITH contacts AS (
    SELECT sensor_id, ts_ing, is_event, max(ts_ing) OVER () - ts_ing AS age
    FROM (
        SELECT sensor_id, ts_ing, false AS is_event FROM stream_data
        UNION ALL
        SELECT sensor_id, ts_ing, true FROM health_check
    )
), charges AS (
    SELECT sensor_id, arg_max(battery, ts_smp) AS battery
    FROM masked_vitals_series
    WHERE battery_status = 'ok'
    GROUP BY ALL
)
SELECT sensor_id, count(s.sensor_id) > 0 AS registered, max(ts_ing) AS last_contact,
       CASE WHEN min(age) IS NULL THEN 'silent'
            WHEN min(age) <= INTERVAL 30 MINUTE THEN 'online'
            ELSE 'offline' END AS status,
       max(battery) AS battery,
       count(*) FILTER (is_event AND age < INTERVAL 1 HOUR) AS events_last_hour
FROM sensors s FULL JOIN contacts USING (sensor_id) LEFT JOIN charges USING (sensor_id)
GROUP BY ALL
