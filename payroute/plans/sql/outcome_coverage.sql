WITH totals AS (
  SELECT coalesce(sum(n_attempts), 0)::BIGINT AS steps, coalesce(sum(n_from_log), 0)::BIGINT AS from_log FROM policy_outcomes
)
SELECT 'log' AS source, from_log AS n, from_log / nullif(steps, 0) AS share FROM totals
UNION ALL
SELECT 'model', steps - from_log, (steps - from_log) / nullif(steps, 0) FROM totals
