SELECT title, artists, min(chart_date) AS first_date, max(chart_date) AS last_date,
       (max(chart_date) - min(chart_date))::INT AS stay_days
FROM chart_entries
WHERE title IS NOT NULL AND artists IS NOT NULL
GROUP BY title, artists
QUALIFY rank() OVER (ORDER BY stay_days DESC) = 1
