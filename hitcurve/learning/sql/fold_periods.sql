-- uses: fold_members
SELECT fold,
       min(chart_date) FILTER (role = 'train') AS train_from, max(chart_date) FILTER (role = 'train') AS train_to,
       min(chart_date) FILTER (role = 'test') AS test_from, max(chart_date) FILTER (role = 'test') AS test_to,
       count(*) FILTER (role = 'train') AS train_rows, count(*) FILTER (role = 'test') AS test_rows,
       count(*) FILTER (role = 'train' AND target = 1) AS train_positives,
       count(*) FILTER (role = 'test' AND target = 1) AS test_positives
FROM (SELECT unnest(range(1, 6))::INT AS fold) LEFT JOIN fold_members USING (fold)
GROUP BY fold
