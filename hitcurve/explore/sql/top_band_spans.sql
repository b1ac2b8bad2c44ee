SELECT year(chart_date)::INT AS chart_year, song_id, (max(chart_date) - min(chart_date))::INT AS span_days,
       span_days / 7 + 1 AS length_weeks
FROM chart_entries
WHERE chart_rank <= 50 AND year(chart_date) BETWEEN 2017 AND 2022
GROUP BY chart_year, song_id
