WITH checked AS (
  SELECT tx_id, coalesce(psp IN (SELECT psp FROM provider_fees), false) AS known_psp,
         concat_ws(',', if(tmsp IS NULL, 'tmsp', NULL), if(country IS NULL, 'country', NULL),
                   if(amount IS NULL, 'amount', NULL), if(success IN (0, 1), NULL, 'success'),
                   if(psp IS NULL, 'psp', NULL), if(secured_3d IN (0, 1), NULL, 'secured_3d'),
                   if(card IS NULL, 'card', NULL)) AS bad_columns
  FROM payment_attempts
)
SELECT tx_id, count(*) AS n_copies, bad_columns = '' AS is_valid, bad_columns, known_psp FROM checked GROUP BY ALL
