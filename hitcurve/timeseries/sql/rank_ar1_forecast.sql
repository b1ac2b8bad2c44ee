-- uses: numbered_months
SELECT scope, series_key, count(*)::INT AS months, max(month_end) AS last_month_end,
       if(max(previous_rank) > min(previous_rank), regr_intercept(mean_rank, previous_rank), NULL) AS intercept,
       if(max(previous_rank) > min(previous_rank), regr_slope(mean_rank, previous_rank), NULL) AS slope,
       intercept + slope * arg_max(mean_rank, month_end) AS forecast
FROM numbered_months
WHERE n >= 3
GROUP BY scope, series_key
