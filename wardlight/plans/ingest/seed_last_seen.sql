-- uses: parse_packets
SELECT sensor_id, coalesce(max(h.ts_smp), to_timestamp(0)) AS last_seen
FROM (SELECT DISTINCT sensor_id FROM parse_packets WHERE sensor_id IS NOT NULL)
LEFT JOIN stream_data h USING (sensor_id)
GROUP BY sensor_id
