-- uses: valid_readings
SELECT DISTINCT ON (sensor_id, modality, ts_smp) sensor_id, modality, ts_smp,
       count(*) OVER period AS readings,
       avg(value) OVER period AS rolling_mean,
       max(value) OVER period AS rolling_max
FROM valid_readings
WINDOW period AS (
    PARTITION BY sensor_id, modality ORDER BY epoch_us(ts_smp)
    RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW
)
