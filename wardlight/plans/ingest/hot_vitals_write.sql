-- uses: parse_packets, normalize_event_time
WITH accepted AS (
    SELECT *
    FROM packets JOIN parse_packets USING (seq) JOIN normalize_event_time USING (seq)
    WHERE sensor_id IS NOT NULL AND ts_smp > to_timestamp(0) AND ts_smp <= ts_ing
    QUALIFY ts_smp = max(ts_smp) OVER (PARTITION BY sensor_id ORDER BY ts_ing, seq)
)
SELECT sensor_id, date_trunc('millisecond', a.ts_smp) AS ts_smp,
       date_trunc('millisecond', a.ts_ing) AS ts_ing, seq, hr, "temp", spo2, battery
FROM accepted a
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, date_trunc('millisecond', a.ts_smp) ORDER BY a.ts_ing DESC, seq DESC
) = 1
