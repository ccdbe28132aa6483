WITH marked AS (
    SELECT sensor_id, ts_ing, seq,
           count(*) FILTER (modality = 'temp' AND value BETWEEN 25 AND 45) > 0
           AND count(*) FILTER (modality = 'hr' AND value BETWEEN 0 AND 350) = 0
           AND count(*) FILTER (modality = 'SpO2' AND value BETWEEN 0 AND 100) = 0 AS suspect
    FROM vitals_history
    GROUP BY ALL
)
SELECT sensor_id, ts_ing::DATE AS ing_date, count(*) AS samples,
       count(*) FILTER (suspect) AS suspect_samples,
       min(ts_ing) FILTER (suspect) AS first_ts, max(ts_ing) FILTER (suspect) AS last_ts
FROM marked
GROUP BY ALL
HAVING suspect_samples > 0
