SELECT song_id, first(title ORDER BY chart_date, entry_id) AS title,
       min(chart_date) AS first_date, max(chart_date) AS last_date, (last_date - first_date)::INT AS stay_days,
       first(chart_rank ORDER BY chart_date, entry_id) AS debut_rank,
       first(chart_rank ORDER BY chart_date DESC, entry_id) AS last_rank,
       min(chart_rank) AS peak_rank, first(chart_date ORDER BY chart_rank, chart_date) AS peak_date,
       count(DISTINCT chart_date) AS days_charted, count(DISTINCT chart_date) FILTER (chart_rank <= 50) AS top50_days,
       avg(chart_rank) AS mean_rank
FROM chart_entries
GROUP BY song_id
