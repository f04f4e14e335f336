SELECT trial_id, run_id, psp, max_depth, n_leaves, cv_auc_mean, cv_auc_se,
       if(isfinite(train_auc), round(train_auc - cv_auc_mean, 9), NULL) AS overfit_gap,
       avg(cv_auc_se) OVER (PARTITION BY run_id, psp, max_depth) AS mean_se_at_depth
FROM scored_trials WHERE is_scored
