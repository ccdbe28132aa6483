-- uses: clipped_assignments
WITH points AS (
    SELECT a.*, ts_ing AS point
    FROM clipped_assignments a JOIN vitals_history USING (sensor_id)
    WHERE from_ts <= ts_ing AND ts_ing < to_ts
    UNION
    SELECT *, unnest([from_ts, to_ts]) FROM clipped_assignments
), silences AS (
    SELECT *, (epoch_us(point) - lag(epoch_us(point)) OVER (
        PARTITION BY patient_id, sensor_id, from_ts, to_ts ORDER BY point
    )) / 1e6 AS seconds
    FROM points
)
SELECT patient_id, sensor_id, from_ts, to_ts,
       count(*) FILTER (seconds > 1800) AS outages,
       coalesce(sum(seconds) FILTER (seconds > 1800), 0) AS downtime_s,
       1e8 * downtime_s / (epoch_us(to_ts) - epoch_us(from_ts)) AS downtime_pct,
       max(seconds) AS longest_silence_s
FROM silences
GROUP BY patient_id, sensor_id, from_ts, to_ts
