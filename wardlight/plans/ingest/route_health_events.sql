-- uses: validated_samples
SELECT seq, sensor_id,
       date_trunc('millisecond', ts_ing) AS ts_ing,
       date_trunc('millisecond', ts_smp) AS ts_smp,
       CASE WHEN regexp_matches(flags, 'TS_|hr_') THEN hr END AS hr,
       CASE WHEN regexp_matches(flags, 'TS_|temp_') THEN "temp" END AS "temp",
       CASE WHEN regexp_matches(flags, 'TS_|SpO2_') THEN spo2 END AS spo2,
       CASE WHEN regexp_matches(flags, 'TS_|battery_') THEN battery END AS battery,
       flags
FROM validated_samples
WHERE sensor_id IS NOT NULL AND flags <> ''
