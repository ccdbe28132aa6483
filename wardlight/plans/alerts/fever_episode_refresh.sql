-- uses: sustained_fever_episodes, warehouse_append
WITH refreshed AS (
    SELECT sensor_id, min(ts_smp) AS start_ts, max(ts_smp) AS end_ts, count(*) AS readings
    FROM (
        SELECT *, coalesce(flag_type_code = 0 AND value > 40 AND NOT isnan(value), false) AS high,
               count(*) FILTER (NOT high) OVER (
                   PARTITION BY sensor_id ORDER BY ts_smp NULLS FIRST, ts_ing, seq
               ) AS run
        FROM (FROM vitals_history UNION ALL BY NAME FROM warehouse_append)
        WHERE modality = 'temp'
    )
    WHERE high
    GROUP BY sensor_id, run
    HAVING readings >= 3
)
SELECT *, 'kept' AS change FROM (FROM refreshed INTERSECT FROM sustained_fever_episodes)
UNION ALL
SELECT *, 'added' FROM (FROM refreshed EXCEPT FROM sustained_fever_episodes)
UNION ALL
SELECT *, 'removed' FROM (FROM sustained_fever_episodes EXCEPT FROM refreshed)
