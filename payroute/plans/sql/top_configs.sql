SELECT run_id, psp, place, trial_id, max_depth, min_samples_leaf, min_samples_split, cv_auc_mean, cv_auc_se, n_leaves
FROM scored_trials WHERE is_scored AND place <= 10
