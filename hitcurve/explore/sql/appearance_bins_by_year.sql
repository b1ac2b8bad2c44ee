WITH yearly AS (
    SELECT year(chart_date)::INT AS chart_year, title, count(*) AS appearances FROM chart_entries GROUP BY ALL
), bins AS (
    SELECT chart_year, unnest(range(0, 360, 10))::INT AS bin_low FROM (SELECT DISTINCT chart_year FROM yearly)
)
SELECT chart_year, bin_low, bin_low + 10 AS bin_high,
       count(title) FILTER (appearances > bin_low AND appearances <= bin_low + 10) AS titles
FROM bins JOIN yearly USING (chart_year)
GROUP BY chart_year, bin_low
