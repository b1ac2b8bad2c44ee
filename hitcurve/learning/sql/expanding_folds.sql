-- uses: kept_rows
SELECT entry_id, chart_date, row_position,
       len([f FOR f IN range(1, 6) IF row_position >= n - (6 - f) * (n // 6)])::INT AS test_fold
FROM (
    SELECT *, row_number() OVER (ORDER BY chart_date, entry_id) - 1 AS row_position, count(*) OVER () AS n
    FROM kept_rows
)
