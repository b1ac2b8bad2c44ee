-- uses: title_summary
SELECT measure, points, count(*) AS titles, count(*) / sum(count(*)) OVER (PARTITION BY measure) AS share
FROM (SELECT unnest(['last', 'peak']) AS measure, unnest([last_points, peak_points]) AS points FROM title_summary)
GROUP BY measure, points
