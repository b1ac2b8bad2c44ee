WITH ranked AS (
    SELECT *, score IS NOT NULL AND actual IS NOT NULL AS scored,
           rank() OVER (PARTITION BY scheme, model_name, fold, scored ORDER BY score)
               + (count(*) OVER (PARTITION BY scheme, model_name, fold, scored, score) - 1) / 2 AS mid_rank
    FROM (SELECT DISTINCT * FROM holdout_scores)
)
SELECT scheme, model_name, fold, count(actual = predicted) AS judged, avg((actual = predicted)::INT) AS accuracy,
       count(*) FILTER (scored AND actual) AS positives, count(*) FILTER (scored AND NOT actual) AS negatives,
       (sum(mid_rank) FILTER (scored AND actual) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY scheme, model_name, fold
