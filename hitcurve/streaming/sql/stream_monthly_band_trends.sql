SELECT last_day(chart_date) AS month_end, if(chart_rank <= 50, 'top50', 'rest') AS band,
       count(*) AS chart_rows, avg(chart_rank) AS mean_rank,
       avg(COLUMNS('danceability|energy|loudness|speechiness|acousticness|instrumentalness|valence'))
FROM chart_entries
WHERE chart_rank <= 200
GROUP BY ALL
