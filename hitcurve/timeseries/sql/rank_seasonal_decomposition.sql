-- uses: numbered_months
WITH trends AS (
    SELECT *, if(t BETWEEN 6 AND n - 7, (avg(mean_rank) OVER (series ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
                 + avg(mean_rank) OVER (series ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 2, NULL) AS trend,
           t % 12 AS phase
    FROM numbered_months
    WHERE n >= 24
    WINDOW series AS (PARTITION BY scope, series_key ORDER BY t)
), effects AS (
    SELECT scope, series_key, phase,
           avg(mean_rank - trend) - avg(avg(mean_rank - trend)) OVER (PARTITION BY scope, series_key) AS seasonal
    FROM trends
    GROUP BY scope, series_key, phase
)
SELECT scope, series_key, month_end, mean_rank, trend, seasonal, mean_rank - trend - seasonal AS residual
FROM trends JOIN effects USING (scope, series_key, phase)
