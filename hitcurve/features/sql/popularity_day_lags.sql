-- uses: kept_rows
WITH days AS (
    SELECT song_id, chart_date, (max(points_total) >= 151)::INT AS popularity FROM kept_rows GROUP BY ALL
)
SELECT own.*, coalesce(earlier.popularity, 0) AS lag_30, coalesce(later.popularity, 0) AS target_30
FROM days own
LEFT JOIN days earlier ON earlier.song_id = own.song_id AND earlier.chart_date = own.chart_date - 30
LEFT JOIN days later ON later.song_id = own.song_id AND later.chart_date = own.chart_date + 30
