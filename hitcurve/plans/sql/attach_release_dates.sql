WITH answers AS (
    SELECT *, try_cast(left(release_text || '-01-01', 10) AS DATE) AS answer
    FROM release_lookups
    WHERE http_status = 200 AND regexp_full_match(release_text, '\d{4}(-\d\d(-\d\d)?)?')
), winners AS (
    SELECT song_id, answer FROM answers WHERE year(answer) >= 1900
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY fetched_at DESC, lookup_id DESC) = 1
)
SELECT entry_id, song_id, chart_date, coalesce(answer, own.release_date) AS release_date,
       CASE WHEN answer IS NOT NULL THEN 'lookup' WHEN own.release_date IS NOT NULL THEN 'chart' ELSE 'missing' END
           AS date_source
FROM chart_entries own LEFT JOIN winners USING (song_id)
