-- The history rows that statistics may use.
SELECT * FROM vitals_history WHERE flag_type_code = 0 AND isfinite(value) AND ts_smp IS NOT NULL
