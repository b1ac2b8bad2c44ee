-- uses: holdout_accuracy_auc, holdout_class_report
SELECT scheme, model_name, count(*)::INT AS folds, avg(accuracy) AS mean_accuracy, avg(auc) AS mean_auc,
       avg("precision") AS mean_precision, avg(recall) AS mean_recall, avg(f1) AS mean_f1,
       row_number() OVER (PARTITION BY scheme ORDER BY round(avg(auc), 9) DESC NULLS LAST, model_name)::INT AS place
FROM holdout_accuracy_auc
LEFT JOIN (FROM holdout_class_report WHERE class_label = 'weighted avg') USING (scheme, model_name, fold)
GROUP BY scheme, model_name
