SELECT firmware, modality, count(*) AS row_count, count(DISTINCT sensor_id) AS sensor_count,
       avg((flag_type_code IN (1, 2))::INT) AS bad_value_share,
       avg((flag_type_code IN (3, 4))::INT) AS bad_time_share
FROM (
    SELECT h.*, coalesce(s.firmware, 'unknown') AS firmware
    FROM vitals_history h LEFT JOIN sensors s USING (sensor_id)
)
GROUP BY CUBE (firmware, modality)
HAVING row_count > 0
