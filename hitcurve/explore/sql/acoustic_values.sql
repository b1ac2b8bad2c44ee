-- uses: numeric_values
SELECT *, (x - low) / if(high > low, high - low, 1) AS scaled
FROM (
    SELECT *, min(x) OVER (PARTITION BY name) AS low, max(x) OVER (PARTITION BY name) AS high
    FROM numeric_values
    WHERE name NOT IN ('chart_rank', 'points_total', 'points_share')
)
