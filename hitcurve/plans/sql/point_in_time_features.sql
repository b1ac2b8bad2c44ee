-- uses: kept_rows, artist_features_as_of
WITH earlier_credits AS (
    SELECT day.song_id, day.chart_date, artists, count(*) AS credits
    FROM (SELECT DISTINCT song_id, chart_date FROM kept_rows) day
    JOIN first_credits credit ON credit.song_id = day.song_id AND credit.chart_date < day.chart_date
    GROUP BY ALL
), points AS (
    SELECT song_id, chart_date, sum(credits * (
        SELECT avg(points_share) FROM chart_entries e WHERE e.artists = c.artists AND e.chart_date < c.chart_date
    )) AS artist_points
    FROM earlier_credits c GROUP BY song_id, chart_date
), dated AS (
    SELECT *, year(chart_date) * 12 + month(chart_date) AS m, last_day(chart_date + INTERVAL 1 MONTH) AS known_on,
           min(chart_date) FILTER (points_total >= 151 AND title IS NOT NULL)
               OVER (PARTITION BY title, last_day(chart_date)) AS popular_since
    FROM kept_rows
), months AS (
    SELECT song_id, m, arg_max(if(popular_since IS NULL, 0, 1), entry_id) AS popularity FROM dated GROUP BY ALL
)
SELECT entry_id, k.song_id, k.chart_date, danceability, energy, speechiness, acousticness, valence, loudness,
       if(instrumentalness > 0, 1, 0) AS instrumentalness_binary, continent, points_total,
       coalesce(top50_rows_before, 0) AS top50_counts, coalesce(artist_points, 0) AS artist_points,
       if(popular_since <= k.chart_date, 1, 0) AS popularity, coalesce(earlier.popularity, 0) AS popularity_lag_1,
       epoch(k.chart_date)::BIGINT AS chart_epoch, epoch(release_date)::BIGINT AS release_epoch,
       if(known_on <= max(k.chart_date) OVER (), coalesce(later.popularity, 0), NULL) AS target,
       known_on AS target_known_on
FROM dated k
LEFT JOIN artist_features_as_of a ON a.artist = k.artist AND a.chart_date = k.chart_date
LEFT JOIN points p ON p.song_id = k.song_id AND p.chart_date = k.chart_date
LEFT JOIN months earlier ON earlier.song_id = k.song_id AND earlier.m = k.m - 1
LEFT JOIN months later ON later.song_id = k.song_id AND later.m = k.m + 1
