-- uses: valid_readings
WITH by_hand AS (
    SELECT sensor_id, modality, ts_smp, tolerance, avg(value) AS checked_value
    FROM spot_checks
    JOIN (
        VALUES ('hr', 25, 250, 10), ('temp', 25, 45, 0.5), ('SpO2', 50, 100, 4)
    ) limits(modality, low, high, tolerance) USING (modality)
    WHERE value BETWEEN low AND high
    GROUP BY ALL
), errors AS (
    SELECT sensor_id, modality, tolerance, value - checked_value AS error
    FROM valid_readings JOIN by_hand USING (sensor_id, modality, ts_smp)
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, modality, ts_smp ORDER BY ts_ing DESC, seq DESC
    ) = 1
)
SELECT sensor_id, modality, count(*) AS checks,
       count(*) FILTER (round(abs(error), 6) > tolerance) AS disagreements, avg(error) AS bias,
       avg(error) - 1.96 * stddev_samp(error) AS lower_limit,
       avg(error) + 1.96 * stddev_samp(error) AS upper_limit
FROM errors
GROUP BY ALL
