-- How many purchases, and how many successful ones, each side of the split gets, whichever are drawn.
WITH totals AS (
  SELECT count(DISTINCT purchase_group) AS n, count(DISTINCT purchase_group) FILTER (success = 1) AS k,
         (n + 4) // 5 AS n_test, (2 * n_test * k + n) // greatest(2 * n, 1) AS k_test
  FROM session_attempts
)
SELECT 'test' AS split, n_test AS n_sessions, k_test AS n_successful FROM totals
UNION ALL
SELECT 'train', n - n_test, k - k_test FROM totals
