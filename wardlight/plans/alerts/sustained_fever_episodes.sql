-- uses: high_temp_runs
SELECT * FROM high_temp_runs WHERE readings >= 3
