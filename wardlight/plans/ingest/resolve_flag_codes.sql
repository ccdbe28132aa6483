-- uses: warehouse_append
SELECT flags, modality, flag_type_code, count(*) AS row_count
FROM warehouse_append JOIN validated_samples USING (seq)
GROUP BY ALL
