SELECT amount || '_' || country || '_' || card AS transaction_key, count(*) AS n_estimate,
       (sum(count(*)) OVER ())::BIGINT AS n_total
FROM valid_attempts GROUP BY transaction_key QUALIFY 200 * n_estimate >= n_total
