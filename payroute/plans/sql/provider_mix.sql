WITH tries AS (
  SELECT 'logged' AS routing, ['1', '2', '3+'][least(attempt_number, 3)] AS attempt_group, psp AS used FROM session_attempts
  UNION ALL
  SELECT 'policy', ['1', '2', '3+'][least(step, 3)], psp FROM replayed_steps WHERE c_percent = 4
), cells AS (
  SELECT psp, unnest(['logged', 'logged', 'logged', 'policy', 'policy', 'policy']) AS routing,
         unnest(['1', '2', '3+', '1', '2', '3+']) AS attempt_group
  FROM provider_fees
)
SELECT routing, attempt_group, psp, count(*) FILTER (used = psp) AS n, n / greatest(count(used), 1) AS share
FROM cells LEFT JOIN tries USING (routing, attempt_group) GROUP BY routing, attempt_group, psp
