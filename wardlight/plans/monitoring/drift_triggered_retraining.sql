-- uses: feature_drift, retrain_and_promote
SELECT max_psi, drifted_modalities,
       CASE deploy WHEN true THEN 'promoted' WHEN false THEN 'rejected' ELSE 'no_drift' END
           AS outcome,
       auprc, auprc_legacy, new_version
FROM (
    SELECT max(psi) AS max_psi,
           coalesce(string_agg(modality, ',' ORDER BY place) FILTER (drifted), '')
               AS drifted_modalities
    FROM feature_drift JOIN standard_ranges USING (modality)
)
LEFT JOIN retrain_and_promote ON drifted_modalities <> ''
