-- uses: valid_readings
WITH stays AS (
    SELECT * FROM patient_sensors WHERE end_date IS NULL OR start_date < end_date
), stretches AS (
    SELECT *, lead(from_ts) OVER (PARTITION BY sensor_id ORDER BY from_ts) AS to_ts
    FROM (SELECT DISTINCT sensor_id, unnest([start_date, end_date]) AS from_ts FROM stays)
    WHERE from_ts IS NOT NULL
), contested AS (
    SELECT sensor_id, from_ts, to_ts, count(DISTINCT patient_id) AS candidates,
           first(s.patient_id ORDER BY start_date DESC, s.patient_id DESC) AS patient_id
    FROM stretches JOIN stays s USING (sensor_id)
    WHERE start_date <= from_ts AND (end_date IS NULL OR from_ts < end_date)
    GROUP BY ALL
    HAVING candidates > 1
)
SELECT c.*, count(*) FILTER (from_ts <= ts_smp AND (to_ts IS NULL OR ts_smp < to_ts)) AS readings
FROM contested c LEFT JOIN valid_readings USING (sensor_id)
GROUP BY ALL
