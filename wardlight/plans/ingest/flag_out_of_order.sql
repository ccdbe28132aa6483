-- uses: parse_packets, normalize_event_time, seed_last_seen
WITH marked AS (
    SELECT seq, sensor_id, ts_smp, ts_invalid, greatest(
        coalesce(last_seen, to_timestamp(0)),
        max(ts_smp) FILTER (sensor_id IS NOT NULL AND NOT ts_invalid AND ts_smp <= ts_ing) OVER (
            PARTITION BY sensor_id ORDER BY ts_ing, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    ) AS last_accepted
    FROM packets JOIN parse_packets USING (seq) JOIN normalize_event_time USING (seq)
    LEFT JOIN seed_last_seen USING (sensor_id)
)
SELECT seq, sensor_id, ts_smp, last_accepted,
       NOT ts_invalid AND ts_smp < last_accepted AS out_of_order
FROM marked
