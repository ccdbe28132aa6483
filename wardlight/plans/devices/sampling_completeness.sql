-- uses: clipped_assignments
WITH cuts AS (
    SELECT DISTINCT sensor_id, unnest(
        [from_ts, to_ts] || range(TIMESTAMPTZ '2026-02-01', to_ts, INTERVAL 1 DAY)
    ) AS cut
    FROM clipped_assignments
), pieces AS (
    SELECT sensor_id, cut AS since, lead(cut) OVER (PARTITION BY sensor_id ORDER BY cut) AS till
    FROM cuts
), used AS (
    SELECT *, (
        SELECT count(DISTINCT ts_smp)
        FROM vitals_history h
        WHERE h.sensor_id = p.sensor_id AND flag_type_code IN (0, 1, 2)
          AND since <= ts_smp AND ts_smp < till
    ) AS samples
    FROM pieces p
    WHERE EXISTS (
        FROM clipped_assignments a
        WHERE a.sensor_id = p.sensor_id AND from_ts <= since AND since < to_ts
    )
), days AS (
    SELECT sensor_id, since::DATE AS use_date,
           sum(epoch_us(till) - epoch_us(since)) / 1e6 AS in_use_s, sum(samples)::BIGINT AS received
    FROM used
    GROUP BY ALL
)
SELECT sensor_id, use_date, in_use_s,
       CASE WHEN isfinite(sampling_frequency) AND sampling_frequency > 0
            THEN in_use_s * sampling_frequency END AS expected,
       received, received / expected AS completeness
FROM days LEFT JOIN sensors USING (sensor_id)
