-- uses: hot_vitals_upsert, health_log_write, warehouse_append, packet_quarantine
WITH archived AS (
    SELECT seq, count(*) AS n, string_agg(flag_type_code, ',' ORDER BY place) AS codes
    FROM warehouse_append JOIN standard_ranges USING (modality)
    GROUP BY seq
)
SELECT seq, seq IN (SELECT seq FROM hot_vitals_upsert) AS in_hot, flags AS health_flags,
       coalesce(n, 0) AS warehouse_rows, codes,
       seq IN (SELECT seq FROM packet_quarantine) AS quarantined
FROM packets LEFT JOIN health_log_write USING (seq) LEFT JOIN archived USING (seq)
