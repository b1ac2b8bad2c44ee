-- One row per chart row and numeric column. A row of nulls keeps every column's name there for an empty chart.
SELECT *
FROM (
    SELECT entry_id, song_id, chart_date, chart_rank AS row_rank, chart_rank::DOUBLE AS chart_rank,
           points_total::DOUBLE AS points_total, points_share,
           danceability, energy, loudness, speechiness, acousticness, instrumentalness, valence
    FROM chart_entries
    UNION ALL BY NAME
    SELECT NULL AS entry_id
) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (entry_id, song_id, chart_date, row_rank))))
