SELECT DISTINCT scheme, model_name, fold, dense_rank() OVER falling AS point_no, score AS threshold,
       count(*) FILTER (actual) OVER falling AS tp, count(*) FILTER (NOT actual) OVER falling AS fp,
       tp / nullif(count(*) FILTER (actual) OVER whole, 0) AS tpr,
       fp / nullif(count(*) FILTER (NOT actual) OVER whole, 0) AS fpr
FROM (SELECT DISTINCT * FROM holdout_scores)
WHERE actual IS NOT NULL AND score IS NOT NULL
WINDOW whole AS (PARTITION BY scheme, model_name, fold),
       falling AS (PARTITION BY scheme, model_name, fold ORDER BY score DESC)
