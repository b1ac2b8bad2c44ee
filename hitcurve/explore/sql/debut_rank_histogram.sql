-- uses: title_summary
WITH extent AS (
    SELECT if(min(debut_rank) = max(debut_rank), 0.5, 0)::DOUBLE AS widening,
           min(debut_rank) - widening AS low, max(debut_rank) + widening AS high, count(*) AS total
    FROM title_summary
    HAVING total > 0
), bins AS (
    SELECT *, (high - low) / 100 AS width, unnest(range(100))::INT AS bin_no FROM extent
)
SELECT bin_no, low + bin_no * width AS bin_low, bin_low + width AS bin_high, count(title) AS titles,
       count(title) / (total * width) AS density
FROM bins LEFT JOIN title_summary ON bin_no = least(floor(100 * (debut_rank - low) / (high - low)), 99)
GROUP BY bin_no, low, width, total
