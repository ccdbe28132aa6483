-- uses: stored_hot_rows, dedup_retransmissions
WITH archived AS (
    SELECT sensor_id, ts_smp,
           max(value) FILTER (modality = 'hr' AND NOT isnan(value)) AS hr,
           max(value) FILTER (modality = 'temp' AND NOT isnan(value)) AS "temp",
           max(value) FILTER (modality = 'SpO2' AND NOT isnan(value)) AS spo2,
           max(value) FILTER (modality = 'battery' AND NOT isnan(value)) AS battery
    FROM dedup_retransmissions
    WHERE ts_ing >= '2026-02-26' AND modality IN ('hr', 'temp', 'SpO2', 'battery')
    GROUP BY ALL
), compared AS (
    SELECT sensor_id, ts_smp,
           CASE WHEN h.sensor_id IS NULL THEN 'missing_in_hot'
                WHEN a.sensor_id IS NULL THEN 'missing_in_warehouse'
                ELSE 'values_differ' END AS problem,
           concat_ws(
               ',',
               if(h.hr IS DISTINCT FROM a.hr, 'hr', NULL),
               if(h.temp IS DISTINCT FROM a.temp, 'temp', NULL),
               if(h.spo2 IS DISTINCT FROM a.spo2, 'SpO2', NULL),
               if(h.battery IS DISTINCT FROM a.battery, 'battery', NULL)
           ) AS differing
    FROM (SELECT * FROM stored_hot_rows WHERE ts_ing >= '2026-02-26') h
    FULL JOIN archived a USING (sensor_id, ts_smp)
)
SELECT sensor_id, ts_smp, problem, if(problem = 'values_differ', differing, NULL) AS modalities
FROM compared
WHERE problem <> 'values_differ' OR differing <> ''
