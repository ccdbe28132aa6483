SELECT sensor_id, ts_smp, first(l.label ORDER BY l.labelled_at DESC, l.label DESC) AS label,
       max(l.labelled_at) AS labelled_at, min(l.labelled_at) AS first_labelled_at,
       count(DISTINCT l.label) = 2 AS revised
FROM shock_labels l
WHERE sensor_id IS NOT NULL AND ts_smp IS NOT NULL AND l.label IN (0, 1)
GROUP BY ALL
