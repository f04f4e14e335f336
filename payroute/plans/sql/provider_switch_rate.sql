WITH retried AS (
  SELECT purchase_group, count(DISTINCT psp) > 1 AS switched FROM session_attempts WHERE n_rows > 1 GROUP BY purchase_group
)
SELECT switched, count(purchase_group) AS n_sessions, n_sessions / nullif((SELECT count(*) FROM retried), 0) AS share
FROM (VALUES (true), (false)) AS both_ways(switched) LEFT JOIN retried USING (switched) GROUP BY switched
