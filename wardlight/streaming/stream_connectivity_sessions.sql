SELECT sensor_id, min(ts_ing) AS start_ing, max(ts_ing) AS end_ing, count(*) AS row_count,
       count(*) FILTER (flag_type_code <> 0) AS flagged_rows
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
        PARTITION BY sensor_id ORDER BY ts_ing
    ) AS session
    FROM (
        SELECT *, ts_ing - lag(ts_ing) OVER (PARTITION BY sensor_id ORDER BY ts_ing) AS pause
        FROM vitals_history
    )
)
GROUP BY sensor_id, session
