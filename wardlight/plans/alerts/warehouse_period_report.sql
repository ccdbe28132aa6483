-- uses: score_samples, sustained_fever_episodes
WITH period AS (
    SELECT TIMESTAMPTZ '2026-02-21 12:00:00+00' AS since,
           TIMESTAMPTZ '2026-02-25 00:00:00+00' AS until
), quality AS (
    SELECT sensor_id, count(*) AS row_count, count(*) FILTER (flag_type_code <> 0) AS flagged_rows
    FROM vitals_history JOIN period ON ts_smp >= since AND ts_smp < until
    GROUP BY ALL
), risks AS (
    SELECT sensor_id, count(*) AS scored, max(risk) AS peak_risk
    FROM score_samples JOIN period ON ts_smp >= since AND ts_smp < until
    GROUP BY ALL
), fevers AS (
    SELECT sensor_id, count(*) AS episodes, sum(readings)::BIGINT AS fever_readings,
           min(start_ts) AS fever_from, max(end_ts) AS fever_to
    FROM sustained_fever_episodes JOIN period ON start_ts < until AND end_ts >= since
    GROUP BY ALL
)
SELECT sensor_id, row_count, flagged_rows, coalesce(scored, 0) AS scored, peak_risk,
       coalesce(episodes, 0) AS episodes, coalesce(fever_readings, 0) AS fever_readings,
       fever_from, fever_to
FROM quality LEFT JOIN risks USING (sensor_id) LEFT JOIN fevers USING (sensor_id)
