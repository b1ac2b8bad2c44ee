-- uses: prepare_chart
SELECT coalesce(chart_year, 'all') AS period, count(*) AS prepared_rows, count(*) FILTER (target = 1) AS positives,
       avg(target) AS positive_share, count(gap) AS dated_rows, avg(gap) AS mean_gap_days,
       if(max(gap) > min(gap) AND count(DISTINCT target) FILTER (gap IS NOT NULL) > 1, corr(gap, target), NULL)
           AS gap_target_correlation
FROM (
    SELECT strftime(chart_date, '%Y') AS chart_year, target, (chart_epoch - release_epoch) / 86400 AS gap
    FROM prepare_chart
)
GROUP BY ROLLUP (chart_year)
