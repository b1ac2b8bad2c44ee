-- uses: title_summary
SELECT round_even(mean_rank, 0)::INT AS rounded_rank, count(*) AS titles, count(*) / sum(count(*)) OVER () AS share
FROM title_summary
GROUP BY rounded_rank
