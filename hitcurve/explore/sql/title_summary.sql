SELECT title, min(chart_date) AS first_date, max(chart_date) AS last_date,
       first(chart_rank ORDER BY chart_date, entry_id) AS debut_rank,
       first(points_total ORDER BY chart_date, entry_id) AS debut_points,
       first(points_total ORDER BY chart_date DESC, entry_id) AS last_points,
       max(points_total) AS peak_points, avg(chart_rank) AS mean_rank, count(*) AS appearances
FROM chart_entries
WHERE title IS NOT NULL
GROUP BY title
