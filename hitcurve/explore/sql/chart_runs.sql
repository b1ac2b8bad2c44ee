SELECT song_id, row_number() OVER runs AS run_no, first_date, last_date, days_charted, peak_rank,
       (first_date - lag(last_date) OVER runs - 1)::INT AS days_away
FROM (
    SELECT song_id, min(chart_date) AS first_date, max(chart_date) AS last_date,
           count(DISTINCT chart_date) AS days_charted, min(chart_rank) AS peak_rank
    FROM (SELECT *, dense_rank() OVER (PARTITION BY song_id ORDER BY chart_date) AS day_no FROM chart_entries)
    GROUP BY song_id, chart_date - day_no::INT
)
WINDOW runs AS (PARTITION BY song_id ORDER BY first_date)
