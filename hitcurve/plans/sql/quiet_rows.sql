SELECT * FROM chart_entries WHERE song_id NOT IN (SELECT song_id FROM chart_entries WHERE loudness > 0)
