WITH checked AS (
    SELECT entry_id, song_id,
           entry_id NOT IN (SELECT entry_id FROM chart_entries WHERE COLUMNS(*) IS NOT NULL) AS missing_value,
           loudness > 0 AS positive_loudness,
           chart_rank NOT BETWEEN 1 AND 200 AS rank_out_of_range,
           points_total <> 201 - chart_rank::BIGINT AS points_mismatch,
           least(danceability, energy, speechiness, acousticness, instrumentalness, valence) < 0
               OR greatest(danceability, energy, speechiness, acousticness, instrumentalness, valence) > 1
               AS feature_out_of_range,
           release_date > chart_date AS released_after_charting,
           row_number() OVER (PARTITION BY song_id, chart_date, artist ORDER BY entry_id) > 1 AS repeated_credit
    FROM chart_entries
    UNION ALL BY NAME
    SELECT NULL AS entry_id
)
SELECT check_name, count(*) FILTER (failed) AS bad_rows, count(DISTINCT song_id) FILTER (failed) AS bad_songs,
       min(entry_id) FILTER (failed) AS first_entry_id
FROM checked UNPIVOT INCLUDE NULLS (failed FOR check_name IN (COLUMNS(* EXCLUDE (entry_id, song_id))))
GROUP BY check_name
