-- uses: stored_hot_rows
WITH marked AS (
    SELECT *, hr BETWEEN 0 AND 350 AS hr_ok, "temp" BETWEEN 25 AND 45 AS temp_ok,
           spo2 BETWEEN 0 AND 100 AS spo2_ok, battery BETWEEN 0 AND 100 AS battery_ok
    FROM stored_hot_rows
)
SELECT sensor_id, ts_smp,
       if(hr_ok, hr, NULL) AS hr,
       if(temp_ok, "temp", NULL) AS "temp",
       if(spo2_ok, spo2, NULL) AS spo2,
       if(battery_ok, battery, NULL) AS battery,
       CASE hr_ok WHEN true THEN 'ok' WHEN false THEN 'invalid' ELSE 'missing' END AS hr_status,
       CASE temp_ok WHEN true THEN 'ok' WHEN false THEN 'invalid' ELSE 'missing' END AS temp_status,
       CASE spo2_ok WHEN true THEN 'ok' WHEN false THEN 'invalid' ELSE 'missing' END AS spo2_status,
       CASE battery_ok WHEN true THEN 'ok' WHEN false THEN 'invalid' ELSE 'missing' END
           AS battery_status
FROM marked
