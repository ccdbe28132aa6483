-- uses: flag_future_events, flag_out_of_order, validate_measurements
WITH value_flags AS (
    SELECT seq, string_agg(modality || '_' || status, ',' ORDER BY place) AS text
    FROM validate_measurements JOIN standard_ranges USING (modality)
    WHERE status <> 'OK'
    GROUP BY seq
)
SELECT seq, p.sensor_id, t.ts_smp, f.ts_ing, hr, "temp", spo2, battery,
       CASE WHEN malformed
           THEN 'TS_INV,heart_rate_NAN,body_temperature_NAN,spO2_NAN,battery_level_NAN'
           ELSE concat_ws(
               ',',
               CASE WHEN ts_invalid THEN 'TS_INV' WHEN future OR out_of_order THEN 'TS_IMP' END,
               value_flags.text
           )
       END AS flags
FROM parse_packets p
JOIN normalize_event_time t USING (seq)
JOIN flag_future_events f USING (seq)
JOIN flag_out_of_order USING (seq)
LEFT JOIN value_flags USING (seq)
