-- uses: served_outcomes
SELECT model_version, score_date, count(*) AS predictions, count(label) AS labelled,
       count(*) FILTER (label = 1) AS positives,
       avg(score) FILTER (label IS NOT NULL) AS mean_score,
       avg((score - label) ** 2) AS brier,
       CASE WHEN labelled > 0 THEN coalesce(avg(precise) FILTER (label = 1), 0) END AS auprc
FROM (
    SELECT *,
           avg(label) OVER (PARTITION BY model_version, score_date ORDER BY score DESC) AS precise
    FROM served_outcomes
)
GROUP BY model_version, score_date
