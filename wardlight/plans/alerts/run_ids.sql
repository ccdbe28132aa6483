-- uses: condition_changes
SELECT * EXCLUDE (is_high_temp, new_block),
       count(*) FILTER (new_block = 1) OVER (
           PARTITION BY sensor_id ORDER BY ts_smp NULLS FIRST, ts_ing, seq
       ) AS block_id
FROM condition_changes
WHERE is_high_temp
