-- uses: numbered_months
WITH products AS (
    SELECT scope, series_key, a.n, a.varies, (b.t - a.t)::INT AS lag_no, sum(a.deviation * b.deviation) AS product
    FROM numbered_months a JOIN numbered_months b USING (scope, series_key)
    WHERE b.t - a.t BETWEEN 0 AND 40
    GROUP BY ALL
), acfs AS (
    SELECT *, if(varies, product / first(product) OVER (PARTITION BY scope, series_key ORDER BY lag_no), NULL) AS acf
    FROM products
)
SELECT scope, series_key, lag_no, acf,
       CASE WHEN NOT varies THEN NULL WHEN lag_no = 0 THEN 0
            ELSE 1.96 * sqrt((2 * sum(acf * acf) OVER shorter - 1) / n) END AS band
FROM acfs
WINDOW shorter AS (PARTITION BY scope, series_key ORDER BY lag_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
