-- uses: top_band_spans
SELECT chart_year, span_days, length_weeks, count(*) AS songs,
       count(*) / sum(count(*)) OVER (PARTITION BY chart_year) AS share
FROM top_band_spans
GROUP BY chart_year, span_days, length_weeks
