-- uses: title_summary
SELECT debut_points, count(*) AS titles, count(*) / sum(count(*)) OVER () AS share
FROM title_summary
GROUP BY debut_points
