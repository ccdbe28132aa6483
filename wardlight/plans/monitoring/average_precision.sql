-- The stepwise area is the mean, over the positive cases, of the precision at their score.
-- uses: served_outcomes
SELECT model_version, count(*) AS case_count, sum(label)::BIGINT AS positives,
       coalesce(avg(precise) FILTER (label = 1), 0) AS auprc
FROM (
    SELECT *, avg(label) OVER (PARTITION BY model_version ORDER BY score DESC) AS precise
    FROM served_outcomes
    WHERE label IS NOT NULL
)
GROUP BY ALL
