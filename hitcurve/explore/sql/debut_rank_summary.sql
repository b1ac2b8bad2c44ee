-- uses: title_summary
SELECT count(*) AS titles, avg(debut_rank) AS mean_rank, median(debut_rank::DOUBLE) AS median_rank,
       100 * avg((debut_rank <= 50)::INT) AS top50_percent, 100 * avg((debut_rank = 1)::INT) AS top1_percent
FROM title_summary
