WITH best AS (
  SELECT run_id, psp, cv_auc_mean AS best_cv_auc, cv_auc_mean - cv_auc_se AS threshold_1se FROM scored_trials WHERE place = 1
)
SELECT b.run_id, b.psp, trial_id, max_depth, min_samples_leaf, min_samples_split, n_leaves, depth, cv_auc_mean,
       best_cv_auc, threshold_1se, count(trial_id) OVER (PARTITION BY b.run_id, b.psp) AS n_candidates,
       best_cv_auc - cv_auc_mean AS delta
FROM best AS b LEFT JOIN scored_trials AS t ON t.run_id = b.run_id AND t.psp = b.psp AND cv_auc_mean >= threshold_1se
QUALIFY row_number() OVER (
  PARTITION BY b.run_id, b.psp ORDER BY n_leaves, depth, max_depth, min_samples_leaf DESC, min_samples_split DESC, trial_id
) = 1
