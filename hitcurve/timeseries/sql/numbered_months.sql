-- uses: monthly_mean_rank
SELECT *, row_number() OVER (series ORDER BY month_end) - 1 AS t, count(*) OVER series AS n,
       mean_rank - avg(mean_rank) OVER series AS deviation,
       max(mean_rank) OVER series > min(mean_rank) OVER series AS varies,
       lag(mean_rank) OVER (series ORDER BY month_end) AS previous_rank,
       lag(month_end) OVER (series ORDER BY month_end) AS previous_month_end
FROM monthly_mean_rank
WINDOW series AS (PARTITION BY scope, series_key)
