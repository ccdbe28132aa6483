-- uses: dataset_csv_io
SELECT * EXCLUDE (origin) FROM dataset_csv_io WHERE origin = 'new'
