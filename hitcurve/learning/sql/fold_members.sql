-- uses: expanding_folds, prepare_chart
SELECT fold, if(test_fold = fold, 'test', 'train') AS role, entry_id, chart_date, row_position, target
FROM (SELECT *, unnest(range(1, 6))::INT AS fold FROM expanding_folds)
JOIN prepare_chart USING (entry_id, chart_date)
WHERE test_fold <= fold
