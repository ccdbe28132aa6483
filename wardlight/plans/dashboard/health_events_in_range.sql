WITH events AS (
    SELECT DISTINCT *, nullif(regexp_extract(flag, '^(hr|temp|SpO2|battery)_', 1), '') AS modality,
           CASE modality WHEN 'hr' THEN hr WHEN 'temp' THEN "temp" WHEN 'SpO2' THEN spo2
                         WHEN 'battery' THEN battery END AS stored
    FROM (SELECT *, unnest(flags) AS flag FROM health_check)
    WHERE flag IS NOT NULL AND ts_ing >= '2026-02-27 12:00:00+00' AND ts_ing < '2026-03-01'
)
SELECT seq, flag, sensor_id, ts_ing, ts_smp, modality,
       CASE WHEN stored::TEXT NOT LIKE '%nan' THEN stored END AS value
FROM events
