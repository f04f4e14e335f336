WITH counted AS (
  SELECT unnest(['tx_id', 'tmsp', 'country', 'amount', 'success', 'psp', 'secured_3d', 'card']) AS column_name,
         unnest(['bigint', 'timestamp_ntz', 'string', 'decimal(12,2)', 'int', 'string', 'int', 'string']) AS dtype,
         unnest([count(tx_id), count(tmsp), count(country), count(amount),
                 count(success), count(psp), count(secured_3d), count(card)]) AS n_present,
         count(*) AS n
  FROM payment_attempts
)
SELECT column_name, dtype, n - n_present AS n_missing,
       round_even(10000 * (n - n_present) / nullif(n, 0), 0) / 100 AS pct_missing
FROM counted
