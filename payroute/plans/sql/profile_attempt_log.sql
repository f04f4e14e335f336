WITH totals AS (
  SELECT count(*) AS n_rows, 8 AS n_cols, min(tmsp) AS first_ts, max(tmsp) AS last_ts,
         ((epoch_us(max(tmsp)) - epoch_us(min(tmsp))) // 86400000000)::INT AS days,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_attempts)) AS n_duplicates,
         count(*) - (SELECT count(*) FROM dedup_attempts) AS n_repeated_payments,
         count(*) - (SELECT count(*) FROM valid_attempts) AS n_invalid,
         (SELECT count(DISTINCT purchase_group) FROM session_attempts) AS n_sessions,
         (SELECT count(*) FROM session_attempts AS s WHERE s.n_rows = 1) AS n_single
  FROM payment_attempts
)
SELECT *, n_sessions - n_single AS n_multi, n_single / nullif(n_sessions, 0) AS single_share,
       (n_sessions - n_single) / nullif(n_sessions, 0) AS multi_share
FROM totals
