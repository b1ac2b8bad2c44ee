-- uses: kept_rows
SELECT title,
       max(points_total) AS max_points,
       (max(points_total) >= 151)::INT AS popularity,
       count(DISTINCT last_day(chart_date)) AS months_charted,
       count(DISTINCT last_day(chart_date)) FILTER (points_total >= 151) AS months_popular
FROM kept_rows
WHERE title IS NOT NULL
GROUP BY title
