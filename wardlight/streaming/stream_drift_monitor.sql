-- uses: binned_vitals
WITH baseline AS (
    SELECT modality, bin, count(*) / sum(count(*)) OVER (PARTITION BY modality) AS share
    FROM binned_vitals
    WHERE is_baseline
    GROUP BY modality, bin
), counted AS (
    SELECT ts_ing::DATE AS ing_date, modality, bin, count(*) AS n
    FROM binned_vitals
    WHERE is_current
    GROUP BY ALL
), days AS (
    SELECT ing_date, modality, sum(n)::BIGINT AS readings FROM counted GROUP BY ALL
), shares AS (
    SELECT ing_date, modality, readings, share, greatest(share, 0.0001) AS b,
           greatest(n / readings, 0.0001) AS c
    FROM (SELECT *, unnest(range(20)) AS bin FROM days)
    LEFT JOIN counted USING (ing_date, modality, bin)
    LEFT JOIN baseline USING (modality, bin)
)
SELECT ing_date, modality, readings,
       CASE WHEN count(share) > 0 THEN sum((c - b) * ln(c / b)) END AS psi,
       coalesce(psi > 0.2, false) AS drifted
FROM shares
GROUP BY ing_date, modality, readings
