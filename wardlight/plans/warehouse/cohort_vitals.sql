-- uses: attributed_readings
WITH per_patient AS (
    SELECT patient_id, modality, count(*) AS n, avg(value) AS mean, max(value) AS peak
    FROM attributed_readings
    WHERE patient_id IS NOT NULL AND flag_type_code = 0 AND isfinite(value)
    GROUP BY ALL
)
SELECT if(upper(trim(p.sex, ' ')) IN ('F', 'M'), upper(trim(p.sex, ' ')), 'unknown') AS sex,
       CASE WHEN 2026 - birth_year BETWEEN 0 AND 39 THEN '0-39'
            WHEN 2026 - birth_year BETWEEN 40 AND 64 THEN '40-64'
            WHEN 2026 - birth_year BETWEEN 65 AND 79 THEN '65-79'
            WHEN 2026 - birth_year BETWEEN 80 AND 110 THEN '80-110'
            ELSE 'unknown' END AS age_band,
       modality, count(*) AS patient_count, sum(n)::BIGINT AS readings,
       avg(mean) AS mean_of_means, median(peak) AS median_peak
FROM per_patient LEFT JOIN patients p USING (patient_id)
GROUP BY ALL
