SELECT scope, series_key, last_day(chart_date) AS month_end, count(*) AS chart_rows,
       sum(chart_rank)::DOUBLE / count(*) AS mean_rank
FROM (
    SELECT unnest(['chart', 'continent', 'artist']) AS scope, unnest(['all', continent, artist]) AS series_key,
           chart_date, chart_rank
    FROM chart_entries
)
WHERE series_key IS NOT NULL
GROUP BY ALL
