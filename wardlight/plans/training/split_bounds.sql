-- uses: retraining_dataset
SELECT min(ts_ing) FILTER (split = 'TRAIN') AS train_start_ts,
       max(ts_ing) FILTER (split = 'TRAIN') AS train_end_ts,
       min(ts_ing) FILTER (split = 'TEST_1') AS test_start_ts,
       max(ts_ing) FILTER (split = 'TEST_1') AS test_end_ts
FROM retraining_dataset
