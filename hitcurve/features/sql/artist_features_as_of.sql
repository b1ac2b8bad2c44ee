SELECT DISTINCT artist, chart_date,
       count(*) FILTER (chart_rank <= 50) OVER earlier AS top50_rows_before,
       count(DISTINCT song_id) FILTER (chart_rank <= 50) OVER earlier AS top50_songs_before,
       count(*) FILTER (chart_rank <= 5) OVER earlier > 0 AS top5_before
FROM chart_entries
WHERE artist IS NOT NULL
WINDOW earlier AS (
    PARTITION BY artist ORDER BY chart_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
