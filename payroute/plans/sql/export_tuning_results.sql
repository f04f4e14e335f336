SELECT trial_id, run_id, psp, place, max_depth, min_samples_leaf, min_samples_split, cv_auc_mean, cv_auc_se, n_leaves, depth
FROM scored_trials
