-- uses: holdout_roc_curve
SELECT scheme, model_name, fold, tpr - fpr AS youden_index, threshold, tpr, fpr
FROM holdout_roc_curve
WHERE youden_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY scheme, model_name, fold ORDER BY youden_index DESC, threshold DESC) = 1
