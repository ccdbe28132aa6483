-- uses: high_temp_readings
SELECT *, coalesce(is_high_temp <> lag(is_high_temp) OVER (
    PARTITION BY sensor_id ORDER BY ts_smp NULLS FIRST, ts_ing, seq
), false)::INT AS new_block
FROM high_temp_readings
