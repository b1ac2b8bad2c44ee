-- uses: debut_rank_summary, top_band_length_shares, longest_stay, rank_autocorrelation, feature_correlation
SELECT 'rows' AS figure, count(*)::DOUBLE AS value FROM chart_entries
UNION ALL SELECT 'songs', count(DISTINCT song_id) FROM chart_entries
UNION ALL SELECT 'titles', count(DISTINCT title) FROM chart_entries
UNION ALL SELECT 'debut_mean_rank', mean_rank FROM debut_rank_summary
UNION ALL SELECT 'debut_median_rank', median_rank FROM debut_rank_summary
UNION ALL SELECT 'debut_top50_percent', top50_percent FROM debut_rank_summary
UNION ALL SELECT 'debut_top1_percent', top1_percent FROM debut_rank_summary
UNION ALL SELECT 'one_week_percent', one_week_percent FROM top_band_length_shares WHERE period = 'all'
UNION ALL SELECT 'over_48_weeks_percent', over_48_weeks_percent FROM top_band_length_shares WHERE period = 'all'
UNION ALL SELECT 'longest_stay_days', max(stay_days) FROM longest_stay
UNION ALL SELECT 'rank_acf_1', max(acf) FROM rank_autocorrelation WHERE scope = 'chart' AND lag_no = 1
UNION ALL SELECT 'corr_danceability_valence', correlation FROM feature_correlation
          WHERE feature_a = 'danceability' AND feature_b = 'valence'
UNION ALL SELECT 'corr_acousticness_energy', correlation FROM feature_correlation
          WHERE feature_a = 'acousticness' AND feature_b = 'energy'
UNION ALL SELECT 'corr_lag_popularity', correlation FROM feature_correlation
          WHERE feature_a = 'popularity_lag_1' AND feature_b = 'popularity'
