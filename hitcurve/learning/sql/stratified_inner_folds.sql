-- uses: fold_members
SELECT fold, entry_id, target,
       (5 * (row_number() OVER (class ORDER BY row_position) - 1) // count(*) OVER class + 1)::INT AS inner_fold
FROM fold_members
WHERE role = 'train'
WINDOW class AS (PARTITION BY fold, target)
