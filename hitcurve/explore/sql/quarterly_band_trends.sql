SELECT date_trunc('quarter', chart_date)::DATE AS quarter_start, if(chart_rank <= 50, 'top50', 'rest') AS band,
       count(*) AS chart_rows,
       avg(COLUMNS('danceability|energy|loudness|speechiness|acousticness|instrumentalness|valence'))
FROM chart_entries
WHERE chart_rank <= 200
GROUP BY ALL
