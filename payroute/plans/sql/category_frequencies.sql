WITH cells AS (
  SELECT unnest(['country', 'psp', 'card', 'success', 'secured_3d']) AS column_name,
         unnest([country, psp, card, success::VARCHAR, secured_3d::VARCHAR]) AS value
  FROM payment_attempts
)
SELECT column_name, value, count(*) AS n, count(*) OVER (PARTITION BY column_name) AS n_distinct
FROM cells WHERE value IS NOT NULL GROUP BY column_name, value
