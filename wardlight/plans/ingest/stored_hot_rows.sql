-- The hot table with null in place of NaN. The values are tested as text, because DuckDB answers
-- isnan() from Parquet statistics, which leave NaN out.
SELECT sensor_id, ts_smp, ts_ing, seq,
       CASE WHEN hr::TEXT NOT LIKE '%nan' THEN hr END AS hr,
       CASE WHEN "temp"::TEXT NOT LIKE '%nan' THEN "temp" END AS "temp",
       CASE WHEN spo2::TEXT NOT LIKE '%nan' THEN spo2 END AS spo2,
       CASE WHEN battery::TEXT NOT LIKE '%nan' THEN battery END AS battery
FROM stream_data
