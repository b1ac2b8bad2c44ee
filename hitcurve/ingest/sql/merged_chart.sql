-- uses: first_credits, winning_deliveries
WITH both_sides AS (
    SELECT false AS delivered, entry_id AS source_id, * EXCLUDE (entry_id) FROM first_credits
    UNION ALL BY NAME
    SELECT true AS delivered, delivery_id AS source_id, * EXCLUDE (delivery_id) FROM winning_deliveries
)
SELECT * REPLACE (max(release_date) OVER credit AS release_date),
       CASE WHEN count(*) OVER credit = 2 THEN 'updated' WHEN delivered THEN 'inserted' ELSE 'kept' END AS outcome
FROM both_sides
WINDOW credit AS (PARTITION BY song_id, chart_date, artist)
QUALIFY delivered = max(delivered) OVER credit
