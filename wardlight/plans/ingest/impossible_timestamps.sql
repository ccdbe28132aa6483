-- uses: flag_future_events, flag_out_of_order
SELECT seq, sensor_id, f.ts_smp, ts_ing, last_accepted,
       CASE WHEN future THEN 'future' ELSE 'late' END AS reason,
       CASE WHEN future THEN epoch_us(f.ts_smp) - epoch_us(ts_ing)
            ELSE epoch_us(last_accepted) - epoch_us(f.ts_smp) END AS off_by_us
FROM flag_future_events f JOIN flag_out_of_order USING (seq)
WHERE sensor_id IS NOT NULL AND (future OR out_of_order)
