WITH classes AS (
    SELECT scheme, model_name, fold, class::INT::VARCHAR AS class_label,
           coalesce(avg((actual = class)::INT) FILTER (predicted = class), 0) AS "precision",
           coalesce(avg((predicted = class)::INT) FILTER (actual = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (actual = class) AS support
    FROM (SELECT *, unnest([false, true]) AS class FROM (SELECT DISTINCT * FROM holdout_scores))
    WHERE actual IS NOT NULL AND predicted IS NOT NULL
    GROUP BY scheme, model_name, fold, class
    HAVING bool_or(actual = class OR predicted = class)
)
FROM classes
UNION ALL
SELECT scheme, model_name, fold, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY scheme, model_name, fold
UNION ALL
SELECT scheme, model_name, fold, 'weighted avg', sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY scheme, model_name, fold
