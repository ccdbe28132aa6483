-- uses: dataset_csv_io
SELECT * EXCLUDE (split, origin) FROM dataset_csv_io WHERE origin = 'old' AND split = 'TRAIN'
