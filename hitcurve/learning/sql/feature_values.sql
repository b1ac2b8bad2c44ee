-- uses: prepare_chart
SELECT *, if(max(x) OVER one > min(x) OVER one, coalesce((x - avg(x) OVER one) / stddev_pop(x) OVER one, 0), 0) AS z
FROM (
    SELECT entry_id, danceability, energy, speechiness, acousticness, valence, loudness_normalized,
           instrumentalness_binary, points_total, top50_counts, artist_points, popularity, popularity_lag_1,
           chart_epoch, release_epoch
    FROM prepare_chart
    UNION ALL BY NAME
    SELECT NULL AS entry_id
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (entry_id))))
WINDOW one AS (PARTITION BY feature)
