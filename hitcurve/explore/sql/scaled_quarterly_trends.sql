-- uses: acoustic_values
SELECT date_trunc('quarter', chart_date)::DATE AS quarter_start, count(DISTINCT entry_id) AS chart_rows,
       avg(scaled) FILTER (name = 'danceability') AS danceability,
       avg(scaled) FILTER (name = 'energy') AS energy,
       avg(scaled) FILTER (name = 'loudness') AS loudness,
       avg(scaled) FILTER (name = 'speechiness') AS speechiness,
       avg(scaled) FILTER (name = 'acousticness') AS acousticness,
       avg(scaled) FILTER (name = 'instrumentalness') AS instrumentalness,
       avg(scaled) FILTER (name = 'valence') AS valence
FROM acoustic_values
WHERE entry_id IS NOT NULL
GROUP BY ALL
