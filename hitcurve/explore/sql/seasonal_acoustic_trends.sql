SELECT year(chart_date)::INT AS chart_year, if(quarter(chart_date) = 2, 'summer', 'winter') AS season,
       count(*) AS chart_rows,
       avg(COLUMNS('danceability|energy|loudness|speechiness|acousticness|instrumentalness|valence'))
FROM chart_entries
WHERE chart_rank <= 50 AND quarter(chart_date) IN (2, 4)
GROUP BY ALL
