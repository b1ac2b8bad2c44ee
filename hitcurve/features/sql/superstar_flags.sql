WITH stars AS (
    SELECT artist FROM chart_entries
    WHERE artist IS NOT NULL AND chart_rank <= 5 AND chart_date < DATE '2023-05-31'
), names AS (
    SELECT artist, unnest(string_split(artist, ', ')) AS name FROM (SELECT DISTINCT artist FROM chart_entries)
)
SELECT entry_id, artist,
       coalesce(artist IN (SELECT artist FROM names WHERE name IN (FROM stars)), false) AS superstar
FROM chart_entries
