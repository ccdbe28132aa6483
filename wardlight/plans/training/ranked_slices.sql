-- Each row's place within its period, the period's size, and the number of new training rows.
-- uses: time_slices
SELECT *,
       row_number() OVER (PARTITION BY period ORDER BY ts_ing, sensor_id, seq, ts_smp, label)
           AS place,
       count(*) OVER (PARTITION BY period) AS size,
       floor(count(*) FILTER (period = 'new') OVER () * 0.7::DOUBLE) AS k,
       CASE WHEN period = 'old_test' THEN 'TEST_0'
            WHEN period = 'new' AND place > k THEN 'TEST_1'
            ELSE 'TRAIN' END AS split,
       left(period, 3) AS origin
FROM time_slices
