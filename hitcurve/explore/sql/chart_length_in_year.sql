SELECT length_days, length_days / 7 AS length_weeks, count(*) AS songs, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT (least(max(chart_date), DATE '2022-12-31') - greatest(min(chart_date), DATE '2022-01-01'))::INT
        AS length_days
    FROM chart_entries
    GROUP BY song_id
)
WHERE length_days > 0
GROUP BY length_days
