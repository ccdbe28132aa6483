-- Every history row with the patient whose assignment covers it.
WITH covered AS (
    SELECT h.sensor_id, ts_smp,
           first(patient_id ORDER BY start_date DESC, patient_id DESC) AS patient_id,
           count(DISTINCT patient_id) AS candidates
    FROM (SELECT DISTINCT sensor_id, ts_smp FROM vitals_history) h
    JOIN patient_sensors a USING (sensor_id)
    WHERE start_date <= ts_smp AND (end_date IS NULL OR ts_smp < end_date)
    GROUP BY ALL
)
SELECT h.*, patient_id, coalesce(candidates, 0) AS candidates
FROM vitals_history h
LEFT JOIN covered c
    ON c.sensor_id = h.sensor_id AND c.ts_smp = if(flag_type_code = 3, NULL, h.ts_smp)
