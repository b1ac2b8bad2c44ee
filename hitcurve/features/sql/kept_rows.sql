-- uses: first_credits
SELECT *, count(*) OVER (PARTITION BY title, song_id, chart_date) AS credits
FROM first_credits
QUALIFY row_number() OVER (PARTITION BY title, song_id, chart_date ORDER BY entry_id) = 1
