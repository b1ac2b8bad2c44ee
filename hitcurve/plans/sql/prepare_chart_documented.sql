-- uses: quiet_rows
WITH credits AS (
    FROM quiet_rows QUALIFY row_number() OVER (PARTITION BY song_id, chart_date, artist ORDER BY entry_id) = 1
), kept AS (
    SELECT *, year(chart_date) * 12 + month(chart_date) AS m FROM credits
    QUALIFY row_number() OVER (PARTITION BY title, song_id, chart_date ORDER BY entry_id) = 1
), labelled AS (
    SELECT *, (title IS NOT NULL AND max(points_total) OVER (PARTITION BY title, m) >= 151)::INT AS popularity
    FROM kept
), months AS (
    SELECT song_id, m, arg_max(popularity, entry_id) AS popularity FROM labelled GROUP BY ALL
), hits AS (
    SELECT artist, count(DISTINCT song_id) AS songs, min(chart_rank) AS best_rank
    FROM quiet_rows WHERE chart_rank <= 50 AND chart_date < DATE '2023-05-31' GROUP BY artist
)
SELECT entry_id, title, own.song_id, chart_date,
       coalesce(list_has_any(string_split(own.artist, ', '), (SELECT list(artist) FROM hits WHERE best_rank <= 10)),
                false) AS superstar,
       coalesce(hits.songs, 0) AS top50_songs, own.popularity,
       coalesce(earlier.popularity, 0) AS popularity_lag_1, coalesce(later.popularity, 0) AS target,
       (chart_date - release_date)::INT AS time_gap_days
FROM labelled own
LEFT JOIN hits ON hits.artist = own.artist
LEFT JOIN months earlier ON earlier.song_id = own.song_id AND earlier.m = own.m - 1
LEFT JOIN months later ON later.song_id = own.song_id AND later.m = own.m + 1
WHERE own.m < (SELECT max(m) FROM kept)
