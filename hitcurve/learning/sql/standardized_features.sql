-- uses: prepare_chart, feature_values
WITH standardized AS (
    FROM (SELECT entry_id, feature, z FROM feature_values)
    PIVOT (first(z) FOR feature IN (
        danceability, energy, speechiness, acousticness, valence, loudness_normalized, instrumentalness_binary,
        points_total, top50_counts, artist_points, popularity, popularity_lag_1, chart_epoch, release_epoch
    ))
)
SELECT entry_id, target, standardized.* EXCLUDE (entry_id),
       if(continent IS NULL, NULL, dense_rank() OVER (ORDER BY continent NULLS LAST) - 1)::INT AS continent_code
FROM prepare_chart JOIN standardized USING (entry_id)
