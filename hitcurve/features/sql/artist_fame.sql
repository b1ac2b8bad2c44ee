-- uses: first_credits
SELECT artist, count(*) AS credits, count(DISTINCT song_id) AS songs, min(chart_rank) AS best_rank,
       coalesce(sum(points_share), 0) AS total_points, avg(points_share) AS mean_points
FROM first_credits
WHERE artist IS NOT NULL
GROUP BY artist
