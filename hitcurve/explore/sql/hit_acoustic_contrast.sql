-- uses: acoustic_values
WITH songs AS (
    SELECT first(entry_id ORDER BY chart_date, entry_id) AS entry_id,
           if(min(chart_rank) <= 50, 'hit', 'other') AS song_group
    FROM chart_entries
    GROUP BY song_id
), debuts AS (
    SELECT name AS feature, song_group, x FROM songs JOIN acoustic_values USING (entry_id)
    UNION ALL
    SELECT name, unnest(['hit', 'other']), NULL FROM acoustic_values WHERE entry_id IS NULL
)
SELECT feature, song_group, count(x) AS songs, avg(x) AS mean, stddev_samp(x) AS std, median(x) AS median
FROM debuts
GROUP BY ALL
