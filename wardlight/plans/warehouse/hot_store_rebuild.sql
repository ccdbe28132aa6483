-- uses: standard_ranges
WITH wide AS (
    SELECT sensor_id, seq, max(ts_ing) AS arrived, max(ts_smp) AS sampled,
           CASE WHEN bool_or(flag_type_code = 3) OR max(ts_smp) IS NULL THEN 'TS_INV'
                WHEN bool_or(flag_type_code = 4) THEN 'TS_IMP' END AS time_flag,
           max(value) FILTER (modality = 'hr' AND NOT isnan(value)) AS hr,
           max(value) FILTER (modality = 'temp' AND NOT isnan(value)) AS temp,
           max(value) FILTER (modality = 'SpO2' AND NOT isnan(value)) AS spo2,
           max(value) FILTER (modality = 'battery' AND NOT isnan(value)) AS battery
    FROM vitals_history
    WHERE modality IN (SELECT modality FROM standard_ranges)
    GROUP BY sensor_id, seq
), samples AS (
    SELECT *, date_trunc('millisecond', arrived) AS ts_ing,
           if(time_flag = 'TS_INV', to_timestamp(0), date_trunc('millisecond', sampled)) AS ts_smp,
           concat_ws(',', time_flag,
               CASE WHEN hr IS NULL THEN 'hr_NAN' WHEN hr NOT BETWEEN 0 AND 350 THEN 'hr_INV' END,
               CASE WHEN temp IS NULL THEN 'temp_NAN'
                    WHEN temp NOT BETWEEN 25 AND 45 THEN 'temp_INV' END,
               CASE WHEN spo2 IS NULL THEN 'SpO2_NAN'
                    WHEN spo2 NOT BETWEEN 0 AND 100 THEN 'SpO2_INV' END,
               CASE WHEN battery IS NULL THEN 'battery_NAN'
                    WHEN battery NOT BETWEEN 0 AND 100 THEN 'battery_INV' END) AS flags
    FROM wide
)
SELECT 'health' AS store, sensor_id, seq, ts_smp, ts_ing,
       if(regexp_matches(flags, 'TS_|hr_INV'), hr, NULL) AS hr,
       if(regexp_matches(flags, 'TS_|temp_INV'), temp, NULL) AS temp,
       if(regexp_matches(flags, 'TS_|SpO2_INV'), spo2, NULL) AS spo2,
       if(regexp_matches(flags, 'TS_|battery_INV'), battery, NULL) AS battery, flags
FROM samples
WHERE flags <> ''
UNION ALL
SELECT 'hot', sensor_id, seq, ts_smp, ts_ing, hr, temp, spo2, battery, NULL
FROM samples
WHERE time_flag IS NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, ts_smp ORDER BY arrived DESC, seq DESC) = 1
