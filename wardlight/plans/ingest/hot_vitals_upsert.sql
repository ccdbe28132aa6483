-- uses: route_hot_samples, stored_hot_rows
WITH versions AS (
    SELECT 1 AS is_new, sensor_id, date_trunc('millisecond', ts_smp) AS ts_smp, ts_ing AS arrived,
           seq, hr, "temp", spo2, battery
    FROM route_hot_samples
    UNION ALL
    SELECT 0, sensor_id, ts_smp, ts_ing, seq, hr, "temp", spo2, battery FROM stored_hot_rows
)
SELECT sensor_id, ts_smp, date_trunc('millisecond', arrived) AS ts_ing, seq,
       hr, "temp", spo2, battery
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, ts_smp ORDER BY is_new DESC, arrived DESC, seq DESC
) = 1
