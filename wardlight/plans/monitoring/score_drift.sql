-- uses: served_outcomes
WITH binned AS (
    SELECT *, len(list_filter(range(1, 10), lambda edge: score >= edge / 10)) AS bin
    FROM served_outcomes
), days AS (
    SELECT model_version, score_date, count(*) AS predictions, avg(score) AS mean_score
    FROM binned
    GROUP BY ALL
), shares AS (
    SELECT model_version, score_date, predictions, mean_score, bin,
           greatest(count(score) / predictions, 0.0001) AS c,
           first(c) OVER (PARTITION BY model_version, bin ORDER BY score_date) AS b
    FROM (SELECT *, unnest(range(10)) AS bin FROM days)
    LEFT JOIN binned USING (model_version, score_date, bin)
    GROUP BY model_version, score_date, predictions, mean_score, bin
)
SELECT model_version, score_date, predictions, mean_score, sum((c - b) * ln(c / b)) AS psi,
       psi > 0.2 AS drifted
FROM shares
GROUP BY model_version, score_date, predictions, mean_score
