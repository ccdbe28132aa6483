-- uses: packet_objects, packet_members
SELECT p.seq,
       p.seq NOT IN (SELECT seq FROM packet_objects) AS malformed,
       max(text) FILTER (key = 'sensor_id') AS sensor_id,
       max(text) FILTER (key = 'event_timestamp') AS event_timestamp,
       max(number) FILTER (key = 'heart_rate') AS hr,
       max(number) FILTER (key = 'body_temperature') AS "temp",
       max(number) FILTER (key = 'spO2') AS spo2,
       max(number) FILTER (key = 'battery_level') AS battery
FROM packets p LEFT JOIN packet_members m USING (seq)
GROUP BY p.seq
