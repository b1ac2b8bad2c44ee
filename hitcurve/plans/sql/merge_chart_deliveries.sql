-- uses: merged_chart
SELECT song_id, chart_date, artist, outcome, source_id, title, chart_rank, points_total, points_share, release_date
FROM merged_chart
