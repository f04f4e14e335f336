WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY psp, attempt_date ORDER BY prob)
            + (count(*) OVER (PARTITION BY psp, attempt_date, prob) - 1) / 2 AS midrank
  FROM scored_attempts
)
SELECT psp, attempt_date, count(*) AS n, avg(success) AS success_rate, avg(prob) AS avg_prob,
       avg((prob - success) ^ 2) AS brier,
       (avg(midrank) FILTER (success = 1) - (sum(success) + 1) / 2) / nullif(sum(1 - success), 0) AS auc
FROM ranked GROUP BY psp, attempt_date
