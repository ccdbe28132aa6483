WITH marked AS (
    SELECT *, coalesce(
               flag_type_code = 0 AND ts_smp IS NOT NULL AND isfinite(value)
               AND direction * value > direction * bound,
               false
           ) AS breach,
           count(*) FILTER (NOT breach) OVER (
               PARTITION BY rule_name, sensor_id ORDER BY ts_smp NULLS FIRST, ts_ing, seq
           ) AS run
    FROM vitals_history JOIN (
        VALUES ('tachycardia', 'hr', 1, 130), ('hypoxia', 'SpO2', -1, 90),
               ('hypothermia', 'temp', -1, 35)
    ) rules(rule_name, modality, direction, bound) USING (modality)
)
SELECT rule_name, sensor_id, min(ts_smp) AS start_ts, max(ts_smp) AS end_ts, count(*) AS readings,
       arg_max(value, direction * value) AS worst_value
FROM marked
WHERE breach
GROUP BY rule_name, sensor_id, run
HAVING readings >= 3
