WITH tokenized AS (
    SELECT line_id, field_sep, line_text,
           if(field_sep = ',', regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                               regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";]*);', 1)) AS tokens
    FROM chart_lines
    WHERE line_no <> 1
), unquoted AS (
    SELECT line_id, [if(token LIKE '"%', replace(token[2:-2], '""', '"'), token) FOR token IN tokens] AS fields
    FROM tokenized
    WHERE len(tokens) = if(field_sep = ',', 21, 20)
      AND list_sum([length(token) + 1 FOR token IN tokens]) = length(line_text) + 1
), split AS (
    SELECT line_id, [nullif(x, '') FOR x IN fields] AS f, [nullif(trim(x, ' '), '') FOR x IN fields] AS t FROM unquoted
), typed AS (
    SELECT line_id, f, t,
           [if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS INT), NULL) FOR x IN t] AS i,
           [if(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL) FOR x IN t] AS d,
           if(regexp_full_match(t[4], '\d\d/\d\d/\d{4}') AND t[4] NOT LIKE '%0000',
              try_strptime(t[4], '%d/%m/%Y')::DATE, NULL) AS chart_date,
           if(regexp_full_match(t[21], '\d{4}-\d\d-\d\d') AND t[21] NOT LIKE '0000%',
              try_cast(t[21] AS DATE), NULL) AS release_date
    FROM split
)
SELECT line_id, i[1] AS chart_rank, f[2] AS title, f[3] AS artists, chart_date,
       d[5] AS danceability, d[6] AS energy, d[7] AS loudness, d[8] AS speechiness, d[9] AS acousticness,
       d[10] AS instrumentalness, d[11] AS valence, f[12] AS artist_slot, f[13] AS artist,
       f[14] AS nationality_slot, f[15] AS nationality, f[16] AS continent, i[17] AS points_total,
       d[18] AS points_share, f[19] AS song_id, f[20] AS song_url, release_date
FROM typed
WHERE i[1] IS NOT NULL AND chart_date IS NOT NULL AND i[17] IS NOT NULL AND f[19] IS NOT NULL
  AND (release_date IS NOT NULL OR t[21] IS NULL)
  AND list_bool_and([d[k] IS NOT NULL OR t[k] IS NULL FOR k IN [5, 6, 7, 8, 9, 10, 11, 18]])
