-- uses: winning_deliveries
SELECT song_id, chart_date, artist, delivery_id, title, chart_rank, points_total, versions FROM winning_deliveries
