SELECT a.psp AS from_psp, b.psp AS to_psp, count(*) AS n, sum(b.success)::BIGINT AS n_success, avg(b.success) AS rate,
       count(*) / sum(count(*)) OVER (PARTITION BY a.psp) AS share
FROM session_attempts AS a
JOIN session_attempts AS b ON a.purchase_group = b.purchase_group AND a.attempt_number + 1 = b.attempt_number
WHERE a.success = 0 GROUP BY a.psp, b.psp
