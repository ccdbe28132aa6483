-- uses: normalize_event_time
SELECT seq, ts_smp, ts_ing, NOT ts_invalid AND ts_smp > ts_ing AS future
FROM normalize_event_time JOIN packets USING (seq)
