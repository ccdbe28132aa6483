-- uses: binned_vitals
WITH cumulated AS (
    SELECT *,
           sum(is_baseline::INT) OVER up_to / nullif(sum(is_baseline::INT) OVER whole, 0) AS b,
           sum(is_current::INT) OVER up_to / nullif(sum(is_current::INT) OVER whole, 0) AS c
    FROM (
        SELECT v.*, coalesce(firmware, 'unknown') AS firmware
        FROM binned_vitals v LEFT JOIN sensors USING (sensor_id)
        WHERE is_baseline OR is_current
    )
    WINDOW whole AS (PARTITION BY modality, firmware),
           up_to AS (PARTITION BY modality, firmware ORDER BY value)
)
SELECT modality, firmware, count(*) FILTER (is_baseline) AS baseline_count,
       count(*) FILTER (is_current) AS current_count, max(abs(b - c)) AS ks_distance
FROM cumulated
GROUP BY ALL
