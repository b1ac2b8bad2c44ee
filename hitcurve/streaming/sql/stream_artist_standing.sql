SELECT artist, count(*) AS chart_rows, count(*) FILTER (chart_rank <= 50) AS top50_rows,
       count(DISTINCT song_id) FILTER (chart_rank <= 50) AS top50_songs,
       min(chart_date) FILTER (chart_rank <= 5) AS top5_since, avg(points_share) AS mean_points
FROM chart_entries
WHERE artist IS NOT NULL
GROUP BY artist
