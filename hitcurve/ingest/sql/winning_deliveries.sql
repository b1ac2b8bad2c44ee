SELECT *, count(DISTINCT delivery_id) OVER (PARTITION BY song_id, chart_date, artist) AS versions
FROM chart_deliveries
QUALIFY row_number() OVER (PARTITION BY song_id, chart_date, artist ORDER BY received_at DESC, delivery_id DESC) = 1
