-- uses: packet_members, parse_packets
SELECT key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(*) AS packet_count,
       count(DISTINCT sensor_id) AS sensor_count,
       min(ts_ing) AS first_seen,
       key IN (
           'sensor_id', 'event_timestamp', 'heart_rate', 'body_temperature', 'spO2', 'battery_level'
       ) AS expected
FROM packet_members JOIN parse_packets USING (seq)
GROUP BY ALL
