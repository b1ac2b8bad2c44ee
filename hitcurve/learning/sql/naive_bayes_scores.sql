-- uses: prepare_chart, fold_members, feature_values
WITH inputs AS (
    SELECT entry_id, feature, z FROM feature_values
    UNION ALL
    SELECT entry_id, generate_subscripts(continent_flags, 1)::VARCHAR, unnest(continent_flags)::INT FROM prepare_chart
), examples AS (
    FROM fold_members JOIN inputs USING (entry_id)
), folds AS (
    SELECT fold, max(prior) AS prior, 1e-9 * max(variance) AS added
    FROM (SELECT fold, avg(target) AS prior, var_pop(z) AS variance FROM examples WHERE role = 'train'
          GROUP BY fold, feature)
    GROUP BY fold
), curves AS (
    SELECT fold, feature, target AS class, if(max(z) = min(z), max(z), favg(z)) AS mean, var_pop(z) AS variance
    FROM examples
    WHERE role = 'train'
    GROUP BY ALL
), evidence AS (
    SELECT entry_id, fold, target, prior, added,
           sum((0.5 - class) * (ln(nullif(variance + added, 0)) + pow(z - mean, 2) / (variance + added))) AS log_ratio
    FROM examples JOIN curves USING (fold, feature) JOIN folds USING (fold)
    WHERE role = 'test'
    GROUP BY entry_id, fold, target, prior, added, feature
), posteriors AS (
    SELECT entry_id, fold, target,
           if(prior IN (0, 1) OR added = 0, prior, prior / (prior + (1 - prior) * exp(least(-sum(log_ratio), 700))))
               AS posterior
    FROM evidence
    GROUP BY entry_id, fold, target, prior, added
)
SELECT entry_id, fold, target, if(posterior < 1e-9, 0, posterior) AS score, (posterior > 0.5)::INT AS predicted
FROM posteriors
