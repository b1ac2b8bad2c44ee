-- uses: prepare_chart
WITH observations AS (
    FROM (
        SELECT entry_id, chart_rank, danceability, energy, speechiness, acousticness, valence, points_total,
               superstar::INT AS superstar, artist_points, popularity, popularity_lag_1, target,
               loudness_normalized, instrumentalness_binary
        FROM prepare_chart
        UNION ALL BY NAME
        SELECT NULL AS entry_id
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (entry_id))))
    UNION ALL
    SELECT entry_id, 'continent_' || level, (level IS NOT DISTINCT FROM continent)::INT
    FROM (SELECT entry_id, continent, unnest((SELECT list(DISTINCT continent) FROM prepare_chart)) AS level
          FROM prepare_chart)
    WHERE level IS NOT NULL
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
    FROM observations a JOIN observations b ON a.entry_id IS NOT DISTINCT FROM b.entry_id
)
SELECT feature_a, feature_b, count(x) AS pair_rows,
       if(max(x) > min(x) AND max(y) > min(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY ALL
