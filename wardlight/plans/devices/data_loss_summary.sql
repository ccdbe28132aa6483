SELECT sensor_id, ts_ing::DATE AS ing_date, modality, count(*) AS total,
       count(*) FILTER (flag_type_code = 1) AS out_of_range,
       count(*) FILTER (flag_type_code = 2) AS missing,
       count(*) FILTER (flag_type_code = 3) AS invalid_time,
       count(*) FILTER (flag_type_code = 4) AS impossible_time,
       100 * avg((flag_type_code <> 0)::INT) AS loss_pct
FROM vitals_history
GROUP BY ALL
