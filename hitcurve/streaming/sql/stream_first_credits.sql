SELECT entry_id, song_id, chart_date, artist, title, chart_rank,
       count(*) OVER (PARTITION BY song_id, chart_date, artist) AS copies
FROM chart_entries
QUALIFY row_number() OVER (PARTITION BY song_id, chart_date, artist ORDER BY entry_id) = 1
