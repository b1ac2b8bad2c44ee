WITH counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM chart_entries) ON COLUMNS(*) INTO NAME column_name VALUE non_null_rows
)
SELECT column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type,
       non_null_rows, (SELECT count(*) FROM chart_entries) - non_null_rows AS null_rows
FROM counts JOIN (DESCRIBE chart_entries) USING (column_name)
