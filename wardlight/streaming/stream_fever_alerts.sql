-- uses: route_hot_samples
SELECT seq, sensor_id, ts_smp, ts_ing, lag(ts_smp, 2) OVER arrival AS start_ts,
       max("temp") OVER (arrival ROWS 2 PRECEDING) AS peak_temp
FROM (SELECT *, coalesce("temp" > 40 AND "temp" <= 45, false) AS high FROM route_hot_samples)
WINDOW arrival AS (PARTITION BY sensor_id ORDER BY ts_ing, seq)
QUALIFY high AND lag(high, 1) OVER arrival AND lag(high, 2) OVER arrival
    AND NOT lag(high, 3, false) OVER arrival
