-- uses: validated_samples
SELECT v.seq, r.modality, v.sensor_id, date_trunc('millisecond', v.ts_smp) AS ts_smp, v.ts_ing,
       m.number AS value,
       CASE WHEN contains(flags, 'TS_INV') THEN 3
            WHEN contains(flags, 'TS_IMP') THEN 4
            WHEN m.number IS NULL THEN 2
            WHEN m.number NOT BETWEEN min_value AND max_value THEN 1
            ELSE 0 END::BIGINT AS flag_type_code
FROM (
    SELECT *, unnest((SELECT list(modality) FROM modality_ranges)) AS modality
    FROM validated_samples
    WHERE sensor_id IS NOT NULL
) v
JOIN modality_ranges r USING (modality)
LEFT JOIN packet_members m ON m.seq = v.seq AND m.key = r.packet_field
