WITH views AS (
  SELECT *, 'min_samples_leaf' AS varied, min_samples_leaf AS value FROM scored_trials WHERE min_samples_split = 50
  UNION ALL
  SELECT *, 'min_samples_split', min_samples_split FROM scored_trials WHERE min_samples_leaf = 20
)
SELECT run_id, psp, varied, value,
       avg(cv_auc_mean) FILTER (max_depth = 3) AS depth_3, avg(cv_auc_mean) FILTER (max_depth = 4) AS depth_4,
       avg(cv_auc_mean) FILTER (max_depth = 5) AS depth_5, avg(cv_auc_mean) FILTER (max_depth = 6) AS depth_6
FROM views WHERE is_scored AND class_weight = 'balanced' AND max_depth BETWEEN 3 AND 6 GROUP BY ALL
