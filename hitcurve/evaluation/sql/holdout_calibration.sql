SELECT scheme, model_name, fold, greatest(least(floor(score * 10), 9), 0)::INT AS score_bin, count(*) AS examples,
       avg(score) AS mean_score, avg(actual::INT) AS positive_share, avg(pow(score - actual::INT, 2)) AS brier_score
FROM (SELECT DISTINCT * FROM holdout_scores)
WHERE actual IS NOT NULL AND score IS NOT NULL
GROUP BY ALL
