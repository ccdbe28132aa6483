-- One valid reading per sensor, modality and instant, beside the reading before it.
-- uses: valid_readings
SELECT sensor_id, modality, ts_smp, value,
       lag(ts_smp) OVER series AS previous_ts, lag(value) OVER series AS previous_value
FROM (
    FROM valid_readings
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, modality, ts_smp ORDER BY ts_ing DESC, seq DESC
    ) = 1
)
WINDOW series AS (PARTITION BY sensor_id, modality ORDER BY ts_smp)
