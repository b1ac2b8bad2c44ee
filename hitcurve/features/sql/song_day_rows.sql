-- uses: kept_rows
SELECT entry_id, title, song_id, chart_date, artist, continent, chart_rank, points_total, credits
FROM kept_rows
