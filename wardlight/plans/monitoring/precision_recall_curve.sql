-- uses: served_outcomes
SELECT DISTINCT model_version, score AS threshold,
       count(*) OVER at_least AS alerts,
       (sum(label) OVER at_least)::BIGINT AS true_alerts,
       true_alerts / alerts AS alert_precision,
       true_alerts / nullif(sum(label) OVER (PARTITION BY model_version), 0) AS alert_recall
FROM served_outcomes
WHERE label IS NOT NULL
WINDOW at_least AS (PARTITION BY model_version ORDER BY score DESC)
