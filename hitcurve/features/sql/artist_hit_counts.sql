SELECT artist,
       count(*) FILTER (chart_rank <= 50 AND chart_date < DATE '2023-05-31') AS top50_rows,
       count(DISTINCT song_id) FILTER (chart_rank <= 50 AND chart_date < DATE '2023-05-31') AS top50_songs
FROM chart_entries
WHERE artist IS NOT NULL
GROUP BY artist
