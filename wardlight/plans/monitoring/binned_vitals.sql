-- The valid vitals with their bin, and whether they are baseline or current readings.
-- uses: valid_readings, standard_ranges, deployed_models
SELECT sensor_id, modality, ts_ing, value,
       least(greatest(floor((value - low) / ((high - low) / 20)), 0), 19) AS bin,
       ts_ing BETWEEN train_start_ts AND train_end_ts AS is_baseline,
       ts_ing > test_end_ts AS is_current
FROM valid_readings JOIN standard_ranges USING (modality) JOIN deployed_models ON kind = 'mean'
WHERE modality <> 'battery'
