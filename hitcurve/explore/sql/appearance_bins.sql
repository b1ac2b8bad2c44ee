-- uses: title_summary
WITH bins AS (
    SELECT bin_set, unnest(edges[:-2]) AS bin_low, unnest(edges[2:]) AS bin_high
    FROM (VALUES ('broad', [0, 10, 50, 100, 500, 1000, 3500]), ('rare', [1, 2, 3, 4, 5])) sets(bin_set, edges)
)
SELECT bin_set, bin_low, bin_high, count(title) AS titles
FROM bins LEFT JOIN title_summary ON appearances >= bin_low AND appearances < bin_high
GROUP BY ALL
