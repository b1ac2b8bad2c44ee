-- uses: fold_members, feature_values
WITH sides AS (
    SELECT fold, feature, if(role = 'train', x, NULL) AS trained, if(role = 'test', x, NULL) AS tested
    FROM fold_members JOIN feature_values USING (entry_id)
    UNION ALL
    SELECT unnest(range(1, 6))::INT, feature, NULL, NULL FROM feature_values WHERE entry_id IS NULL
)
SELECT fold, feature, count(trained) AS train_values, favg(trained) AS train_mean,
       if(max(trained) = min(trained), 1, stddev_pop(trained)) AS train_scale,
       (favg(tested) - train_mean) / train_scale AS test_mean_scaled
FROM sides
GROUP BY fold, feature
