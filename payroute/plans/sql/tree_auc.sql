-- AUC from the successes' mean rank, as in the Mann-Whitney test.
WITH ranked AS (
  SELECT psp, fold, success,
         rank() OVER (PARTITION BY psp, fold ORDER BY score) + (count(*) OVER (PARTITION BY psp, fold, score) - 1) / 2 AS midrank
  FROM session_attempts JOIN attempt_leaves USING (purchase_group, attempt_number, psp)
)
SELECT psp, fold, count(success) AS n, count(*) FILTER (success = 1) AS n_success,
       (avg(midrank) FILTER (success = 1) - (n_success + 1) / 2) / nullif(n - n_success, 0) AS auc
FROM (SELECT DISTINCT psp, fold FROM model_nodes) AS trees LEFT JOIN ranked USING (psp, fold) GROUP BY psp, fold
