-- uses: top_band_spans
SELECT coalesce(chart_year::VARCHAR, 'all') AS period, count(*) AS spans,
       100 * avg((length_weeks = 1)::INT) AS one_week_percent,
       100 * avg((length_weeks > 48)::INT) AS over_48_weeks_percent
FROM top_band_spans
GROUP BY ROLLUP (chart_year)
