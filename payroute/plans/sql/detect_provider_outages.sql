WITH scored AS (
  SELECT psp, date_trunc('hour', tmsp) AS hour, purchase_group, success, prob
  FROM session_attempts JOIN attempt_probabilities USING (purchase_group, attempt_number, psp)
), rated AS (
  SELECT psp, hour, sum(success) < sum(prob) / 2 - 1e-9 AS is_weak FROM scored GROUP BY psp, hour
), numbered AS (
  SELECT *, count(*) FILTER (NOT is_weak) OVER (PARTITION BY psp ORDER BY hour) AS spell FROM rated
), endings AS (
  SELECT purchase_group, max(success) = 0 AS is_lost FROM session_attempts GROUP BY purchase_group
)
SELECT psp, min(hour) AS first_hour, max(hour) AS last_hour, count(DISTINCT hour) AS n_hours, count(*) AS n,
       sum(success)::BIGINT AS n_success, sum(prob) AS expected,
       (expected - n_success) / nullif(sqrt(sum(prob * (1 - prob))), 0) AS z, z IS NULL OR z > 3 AS is_outage,
       count(DISTINCT purchase_group) FILTER (success = 0) AS n_purchases,
       count(DISTINCT purchase_group) FILTER (is_lost) AS n_lost
FROM scored JOIN numbered USING (psp, hour) JOIN endings USING (purchase_group)
WHERE is_weak GROUP BY psp, spell
