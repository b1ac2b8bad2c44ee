SELECT *
FROM chart_entries
QUALIFY row_number() OVER (PARTITION BY song_id, chart_date, artist ORDER BY entry_id) = 1
