-- uses: song_lifecycle
SELECT *, product(1 - departed / at_risk) OVER (PARTITION BY top50_debut ORDER BY stay_days) AS survival
FROM (
    SELECT top50_debut, stay_days, count(*) FILTER (gone) AS departed, count(*) FILTER (NOT gone) AS ongoing,
           (sum(count(*)) OVER (PARTITION BY top50_debut ORDER BY stay_days DESC))::BIGINT AS at_risk
    FROM (
        SELECT debut_rank <= 50 AS top50_debut, stay_days, max(last_date) OVER () - last_date >= 30 AS gone
        FROM song_lifecycle
    )
    GROUP BY top50_debut, stay_days
)
