WITH contests AS (SELECT run_id, psp, count(cv_auc_mean) AS n_scored FROM scored_trials GROUP BY run_id, psp)
SELECT c.run_id, c.psp, c.trial_id, c.max_depth, c.min_samples_leaf, c.min_samples_split, t.class_weight, c.n_leaves,
       c.cv_auc_mean, t.cv_auc_se, if(isfinite(t.train_auc), t.train_auc, NULL) AS train_auc,
       round(if(isfinite(t.train_auc), t.train_auc, NULL) - c.cv_auc_mean, 9) AS overfit_gap,
       best_cv_auc, threshold_1se, n_candidates, n_scored
FROM select_one_se AS c JOIN contests USING (run_id, psp) LEFT JOIN scored_trials AS t ON t.trial_id = c.trial_id
