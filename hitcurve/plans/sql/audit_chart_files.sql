-- uses: ingest_chart_files
WITH headers AS (
    SELECT file_name, field_sep, string_split(regexp_replace(line_text, '^\x{FEFF}', ''), field_sep) AS names
    FROM chart_lines
    WHERE line_no = 1
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1
), counts AS (
    SELECT file_name, count(chart_date) AS accepted_lines,
           count(*) FILTER (line_no <> 1 AND chart_date IS NULL) AS rejected_lines,
           min(chart_date) AS first_date, max(chart_date) AS last_date
    FROM chart_lines LEFT JOIN ingest_chart_files USING (line_id)
    GROUP BY file_name
)
SELECT file_name,
       -- The header names of an export, in order.
       coalesce([trim(name, ' ') FOR name IN names] = [
           'Rank', 'Title', 'Artists', 'Date', 'Danceability', 'Energy', 'Loudness', 'Speechiness', 'Acousticness',
           'Instrumentalness', 'Valence', '# of Artist', 'Artist (Ind.)', '# of Nationality', 'Nationality',
           'Continent', 'Points (Total)', 'Points (Ind for each Artist/Nat)', 'id', 'Song URL', 'release_date'
       ][1:if(field_sep = ',', 21, 20)], false) AS header_ok,
       coalesce(len([name FOR name IN names IF name <> trim(name, ' ')]), 0)::INT AS padded_names,
       accepted_lines, rejected_lines, first_date, last_date
FROM counts LEFT JOIN headers USING (file_name)
