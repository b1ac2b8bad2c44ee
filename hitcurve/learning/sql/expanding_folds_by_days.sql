-- uses: prepare_chart
WITH blocks AS (
    SELECT chart_date, target,
           6 * (chart_date - DATE '2017-02-01') // (max(chart_date) OVER () - DATE '2017-02-01' + 1) AS block
    FROM prepare_chart
    WHERE chart_date >= DATE '2017-02-01'
), roles AS (
    SELECT range::INT AS fold, unnest(['train', 'test']) AS role FROM range(1, 6)
)
SELECT fold, role, min(chart_date) AS first_date, max(chart_date) AS last_date, count(chart_date) AS fold_rows,
       count(*) FILTER (target = 1) AS positives
FROM roles LEFT JOIN blocks ON if(role = 'train', block < fold, block = fold)
GROUP BY fold, role
