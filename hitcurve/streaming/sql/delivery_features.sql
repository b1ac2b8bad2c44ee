-- uses: artist_hit_counts, song_artist_points, title_popularity, popularity_month_lags
SELECT delivery_id, points_total, coalesce(top50_rows, 0) AS top50_counts, coalesce(artist_points, 0) AS artist_points,
       if(points_total >= 151 OR titles.popularity = 1, 1, 0) AS popularity,
       coalesce(months.popularity, 0) AS popularity_lag_1,
       epoch(chart_date)::BIGINT AS chart_epoch, epoch(first_release)::BIGINT AS release_epoch
FROM (SELECT DISTINCT *, strftime(chart_date - INTERVAL 1 MONTH, '%Y-%m') AS month_label FROM chart_deliveries)
LEFT JOIN artist_hit_counts USING (artist)
LEFT JOIN song_artist_points USING (song_id)
LEFT JOIN title_popularity titles USING (title)
LEFT JOIN popularity_month_lags months USING (song_id, month_label)
LEFT JOIN (SELECT song_id, min(release_date) AS first_release FROM chart_entries GROUP BY song_id) USING (song_id)
