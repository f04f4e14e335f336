WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY psp ORDER BY prob) + (count(*) OVER (PARTITION BY psp, prob) - 1) / 2 AS midrank
  FROM scored_attempts
)
SELECT psp, count(success) AS n, count(*) FILTER (success = 1) AS n_success,
       (avg(midrank) FILTER (success = 1) - (n_success + 1) / 2) / nullif(n - n_success, 0) AS auc,
       if(count(DISTINCT success) = 2, avg((prob - success) ^ 2), NULL) AS brier
FROM (SELECT DISTINCT psp FROM model_nodes WHERE fold BETWEEN 0 AND 4) AS providers LEFT JOIN ranked USING (psp) GROUP BY psp
