-- uses: first_credits
SELECT song_id, count(*) AS credits, coalesce(sum(line_up_mean), 0) AS artist_points
FROM first_credits
LEFT JOIN (SELECT artists, avg(points_share) AS line_up_mean FROM chart_entries GROUP BY artists) USING (artists)
GROUP BY song_id
