-- uses: title_summary
WITH most AS (SELECT max(appearances) FROM title_summary)
SELECT bin_low, count(title) AS titles
FROM (SELECT unnest(range(1, (FROM most))) AS bin_low)
LEFT JOIN (SELECT title, least(appearances, (FROM most) - 1) AS bin_low FROM title_summary) USING (bin_low)
GROUP BY bin_low
