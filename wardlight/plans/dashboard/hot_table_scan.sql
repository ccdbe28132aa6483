WITH newest AS (
    SELECT table_id, row_key, family, qualifier, family || '.' || qualifier AS cell,
           CASE WHEN octet_length(cell_value) = 8 THEN cell_value::BIT END AS bits,
           bits::BIGINT AS millis,
           CASE WHEN NOT isnan(bits::DOUBLE) THEN bits::DOUBLE END AS number
    FROM hot_cells
    QUALIFY cell_ts = max(cell_ts) OVER (PARTITION BY table_id, row_key, family, qualifier)
), wide AS (
    SELECT table_id, row_key,
           9999999999999 - try_cast(regexp_extract(row_key, '#(-?\d{1,18})$', 1) AS BIGINT)
               AS keyed,
           if(table_id = 'stream_data', keyed, max(millis) FILTER (cell = 'meta.ts_smp')) AS smp,
           if(table_id = 'stream_data', max(millis) FILTER (cell = 'meta.ts_ing'), keyed) AS ing,
           max(number) FILTER (cell = 'vitals.hr') AS hr,
           max(number) FILTER (cell = 'vitals.temp') AS "temp",
           max(number) FILTER (cell = 'vitals.SpO2') AS spo2,
           max(number) FILTER (cell = 'vitals.battery') AS battery,
           string_agg(qualifier, ',' ORDER BY qualifier) FILTER (family = 'flag') AS flags
    FROM newest
    GROUP BY table_id, row_key
)
SELECT table_id, row_key,
       if(contains(row_key, '#'), regexp_replace(row_key, '#[^#]*$', ''), NULL) AS sensor_id,
       CASE WHEN smp BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamptz(smp * 1000) END AS ts_smp,
       CASE WHEN ing BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamptz(ing * 1000) END AS ts_ing,
       hr, "temp", spo2, battery, coalesce(flags, '') AS flags
FROM wide
