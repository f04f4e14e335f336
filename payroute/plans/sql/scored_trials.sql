-- Every archived trial with its mean AUC and standard error, null unless all five folds are finite, and its place.
WITH checked AS (
  SELECT *, len(fold_aucs) = 5 AND len([auc FOR auc IN fold_aucs IF isfinite(auc)]) = 5 AS is_scored FROM tuning_trials
), scored AS (
  SELECT *, round(list_avg(if(is_scored, fold_aucs, NULL)), 9) AS cv_auc_mean,
         list_stddev_pop(if(is_scored, fold_aucs, NULL)) / sqrt(5) AS cv_auc_se
  FROM checked
)
SELECT *, (row_number() OVER (
  PARTITION BY run_id, psp ORDER BY cv_auc_mean DESC NULLS LAST, max_depth, min_samples_leaf, min_samples_split, trial_id
))::INT AS place
FROM scored
