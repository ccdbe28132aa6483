SELECT sensor_id, coalesce(max(ts_smp), to_timestamp(0)) AS last_seen, count(ts_smp) > 0 AS has_data
FROM sensors FULL JOIN stream_data USING (sensor_id)
GROUP BY ALL
