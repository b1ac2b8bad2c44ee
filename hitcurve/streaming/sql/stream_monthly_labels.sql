WITH months AS (
    SELECT song_id, strftime(chart_date, '%Y-%m') AS month_label, year(chart_date) * 12 + month(chart_date) AS m,
           (max(points_total) >= 151)::INT AS popularity
    FROM chart_entries
    GROUP BY ALL
)
SELECT own.song_id, own.month_label, own.popularity,
       coalesce(earlier.popularity, 0) AS popularity_lag_1, coalesce(later.popularity, 0) AS target
FROM months own
LEFT JOIN months earlier ON earlier.song_id = own.song_id AND earlier.m = own.m - 1
LEFT JOIN months later ON later.song_id = own.song_id AND later.m = own.m + 1
