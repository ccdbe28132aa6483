-- The distinct assignments, cut to the period that is reported on.
SELECT DISTINCT patient_id, sensor_id,
       greatest(start_date, TIMESTAMPTZ '2026-02-01') AS from_ts,
       least(end_date, TIMESTAMPTZ '2026-03-01') AS to_ts
FROM patient_sensors
WHERE from_ts < to_ts
