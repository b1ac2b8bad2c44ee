-- uses: acoustic_values
WITH banded AS (
    SELECT name AS feature, if(row_rank <= 50, 'top50', 'rest') AS band, scaled AS x
    FROM acoustic_values
    WHERE row_rank <= 200 AND scaled IS NOT NULL
), bandwidths AS (
    SELECT feature, band, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS low, max(x) AS high
    FROM banded
    GROUP BY ALL
    HAVING high > low
), grid AS (
    SELECT *, low - 3 * h + point_no * (high - low + 6 * h) / 199 AS grid_value
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM bandwidths)
), densities AS (
    SELECT feature, band, point_no, grid_value,
           sum(copies * exp(-pow(grid_value - x, 2) / (2 * h * h)) / (n * h * sqrt(2 * pi()))) AS density
    FROM grid JOIN (SELECT *, count(*) AS copies FROM banded GROUP BY ALL) USING (feature, band)
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM densities
