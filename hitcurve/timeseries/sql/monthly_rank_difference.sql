-- uses: numbered_months
SELECT scope, series_key, month_end, previous_month_end, mean_rank - previous_rank AS difference
FROM numbered_months
WHERE t > 0
