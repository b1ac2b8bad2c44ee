-- uses: kept_rows, superstar_flags, artist_hit_counts, song_artist_points, title_popularity, popularity_month_lags
WITH levels AS (
    SELECT coalesce(list(DISTINCT continent ORDER BY continent), []) AS continents
    FROM kept_rows WHERE continent IS NOT NULL
), kept AS (
    SELECT *, min(loudness) OVER () AS low, max(loudness) OVER () AS high, (FROM levels) AS continents FROM kept_rows
)
SELECT k.entry_id, chart_rank, k.title, chart_date, danceability, energy, speechiness, acousticness, valence,
       continent, points_total, k.song_id, superstar, coalesce(top50_rows, 0) AS top50_counts, artist_points,
       month_label, coalesce(t.popularity, 0) AS popularity,
       popularity_lag_1, popularity_lag_2, popularity_lag_3, target,
       (loudness - low) / if(high > low, high - low, 1) AS loudness_normalized,
       if(instrumentalness > 0, 1, 0) AS instrumentalness_binary,
       [level IS NOT DISTINCT FROM continent FOR level IN continents] AS continent_flags,
       epoch(chart_date)::BIGINT AS chart_epoch, epoch(release_date)::BIGINT AS release_epoch
FROM kept k
JOIN superstar_flags s ON s.entry_id = k.entry_id
LEFT JOIN artist_hit_counts h ON h.artist = k.artist
JOIN song_artist_points p ON p.song_id = k.song_id
LEFT JOIN title_popularity t ON t.title = k.title
JOIN popularity_month_lags m ON m.song_id = k.song_id AND m.month_label = strftime(chart_date, '%Y-%m')
