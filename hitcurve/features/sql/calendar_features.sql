SELECT entry_id,
       strftime(chart_date, '%Y-%m') AS month_label,
       (year(chart_date) * 12 + month(chart_date))::INT AS month_index,
       last_day(chart_date) AS month_end,
       date_trunc('quarter', chart_date)::DATE AS quarter_start,
       year(chart_date)::INT AS chart_year,
       quarter(chart_date)::INT AS chart_quarter,
       epoch(chart_date)::BIGINT AS chart_epoch,
       epoch(release_date)::BIGINT AS release_epoch,
       (chart_date - release_date)::INT AS time_gap_days
FROM chart_entries
