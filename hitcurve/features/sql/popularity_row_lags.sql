-- uses: kept_rows, title_popularity
WITH labelled AS (
    SELECT entry_id, song_id, chart_date, last_day(chart_date) AS month_end, coalesce(popularity, 0) AS popularity
    FROM kept_rows LEFT JOIN title_popularity USING (title)
)
SELECT entry_id, song_id, chart_date, month_end,
       if(month_end - lag(chart_date, 1) OVER song BETWEEN 0 AND 30, lag(popularity, 1) OVER song, 0) AS row_lag_1,
       if(month_end - lag(chart_date, 2) OVER song BETWEEN 30 AND 60, lag(popularity, 2) OVER song, 0) AS row_lag_2,
       if(month_end - lag(chart_date, 3) OVER song BETWEEN 60 AND 90, lag(popularity, 3) OVER song, 0) AS row_lag_3
FROM labelled
WINDOW song AS (PARTITION BY song_id ORDER BY chart_date, entry_id)
