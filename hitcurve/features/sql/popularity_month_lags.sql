-- uses: kept_rows, title_popularity
WITH months AS (
    SELECT song_id, strftime(chart_date, '%Y-%m') AS month_label, year(chart_date) * 12 + month(chart_date) AS m,
           arg_max(coalesce(popularity, 0), entry_id) AS popularity
    FROM kept_rows LEFT JOIN title_popularity USING (title)
    GROUP BY ALL
)
SELECT own.song_id, own.month_label, own.popularity,
       coalesce(max(other.popularity) FILTER (other.m = own.m - 1), 0) AS popularity_lag_1,
       coalesce(max(other.popularity) FILTER (other.m = own.m - 2), 0) AS popularity_lag_2,
       coalesce(max(other.popularity) FILTER (other.m = own.m - 3), 0) AS popularity_lag_3,
       coalesce(max(other.popularity) FILTER (other.m = own.m + 1), 0) AS target
FROM months own JOIN months other USING (song_id)
GROUP BY ALL
