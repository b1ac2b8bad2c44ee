-- uses: attach_release_dates
WITH one_line AS (
    SELECT entry_id, nullif(translate(COLUMNS(
        '^(title|artists|artist_slot|artist|nationality_slot|nationality|continent|song_id|song_url)$'
    ), chr(13) || chr(10), '  '), '') AS '\1'
    FROM chart_entries
)
SELECT own.chart_date, row_number() OVER (PARTITION BY own.chart_date ORDER BY entry_id) AS day_position, chart_rank,
       t.title, t.artists, danceability, energy, loudness, speechiness, acousticness, instrumentalness, valence,
       t.artist_slot, t.artist, t.nationality_slot, t.nationality, t.continent, points_total, points_share,
       t.song_id, t.song_url, dated.release_date
FROM chart_entries own JOIN one_line t USING (entry_id) JOIN attach_release_dates dated USING (entry_id)
WHERE t.song_id IS NOT NULL
