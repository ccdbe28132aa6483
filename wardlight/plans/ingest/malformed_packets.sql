-- uses: validated_samples
SELECT seq, p.ts_ing, line, ts_smp, flags
FROM packets p JOIN parse_packets USING (seq) JOIN validated_samples USING (seq)
WHERE malformed
