SELECT 'logged' AS routing, n_attempts, count(*) AS n_sessions FROM logged_outcomes GROUP BY ALL
UNION ALL
SELECT 'policy', n_attempts, count(*) FROM policy_outcomes GROUP BY ALL
