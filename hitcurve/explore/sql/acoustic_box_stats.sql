-- uses: acoustic_values
WITH plotted AS (
    SELECT if(name = 'loudness', 'loudness_normalized', name) AS feature, if(name = 'loudness', scaled, x) AS x
    FROM acoustic_values
), boxes AS (
    SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) - 1e-12 AS fence_low, q3 + 1.5 * (q3 - q1) + 1e-12 AS fence_high
    FROM plotted
    GROUP BY feature
)
SELECT feature, q1, median, q3,
       min(x) FILTER (x BETWEEN fence_low AND fence_high) AS whisker_low,
       max(x) FILTER (x BETWEEN fence_low AND fence_high) AS whisker_high,
       count(*) FILTER (x < fence_low) AS outliers_low, count(*) FILTER (x > fence_high) AS outliers_high
FROM plotted JOIN boxes USING (feature)
GROUP BY ALL
