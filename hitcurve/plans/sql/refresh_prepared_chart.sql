-- uses: merged_chart
WITH chart AS (
    SELECT *, row_number() OVER (ORDER BY delivered, source_id) AS place,
           year(chart_date) * 12 + month(chart_date) AS m,
           if(artists IS NULL, NULL, avg(points_share) OVER (PARTITION BY artists)) AS line_up_mean
    FROM merged_chart
), kept AS (
    SELECT *, coalesce(sum(line_up_mean) OVER (PARTITION BY song_id), 0) AS artist_points FROM chart
    QUALIFY row_number() OVER (PARTITION BY title, song_id, chart_date ORDER BY place) = 1
), labelled AS (
    SELECT *, (title IS NOT NULL AND max(points_total) OVER (PARTITION BY title) >= 151)::INT AS popularity,
           min(loudness) OVER () AS low, max(loudness) OVER () AS high
    FROM kept
), months AS (
    SELECT song_id, m, arg_max(popularity, place) AS popularity FROM labelled GROUP BY ALL
), hits AS (
    SELECT artist, count(*) AS hit_rows, min(chart_rank) AS best_rank
    FROM chart WHERE chart_rank <= 50 AND chart_date < (SELECT max(chart_date) FROM chart) GROUP BY artist
)
SELECT title, own.song_id, chart_date, chart_rank,
       coalesce(list_has_any(string_split(own.artist, ', '), (SELECT list(artist) FROM hits WHERE best_rank <= 5)),
                false) AS superstar,
       coalesce(hit_rows, 0) AS top50_counts, artist_points, own.popularity,
       coalesce(earlier.popularity, 0) AS popularity_lag_1, coalesce(later.popularity, 0) AS target,
       (loudness - low) / if(high > low, high - low, 1) AS loudness_normalized
FROM labelled own
LEFT JOIN hits ON hits.artist = own.artist
LEFT JOIN months earlier ON earlier.song_id = own.song_id AND earlier.m = own.m - 1
LEFT JOIN months later ON later.song_id = own.song_id AND later.m = own.m + 1
