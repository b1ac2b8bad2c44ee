-- uses: ingest_chart_files
SELECT line_id, file_name, song_id IS NOT NULL AS accepted, song_id, chart_date, chart_rank, title, artist
FROM chart_lines LEFT JOIN ingest_chart_files USING (line_id)
WHERE line_no <> 1
