-- uses: binned_vitals
WITH shares AS (
    SELECT modality, count(*) FILTER (is_baseline) AS old_n, count(*) FILTER (is_current) AS new_n,
           greatest(old_n / nullif(sum(old_n) OVER (PARTITION BY modality), 0), 0.0001) AS b,
           greatest(new_n / nullif(sum(new_n) OVER (PARTITION BY modality), 0), 0.0001) AS c
    FROM standard_ranges LEFT JOIN binned_vitals USING (modality)
    WHERE modality <> 'battery'
    GROUP BY modality, bin
)
SELECT modality, sum(old_n)::BIGINT AS baseline_count, sum(new_n)::BIGINT AS current_count,
       CASE WHEN baseline_count > 0 AND current_count > 0 THEN sum((c - b) * ln(c / b)) END AS psi,
       coalesce(psi > 0.2, false) AS drifted
FROM shares
GROUP BY modality
