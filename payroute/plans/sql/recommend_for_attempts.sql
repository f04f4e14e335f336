WITH tied AS (
  SELECT * FROM attempt_offers QUALIFY bv >= max(bv) OVER (PARTITION BY purchase_group, attempt_number) - 1e-9
)
SELECT purchase_group, attempt_number, tx_id, logged.psp, tied.psp AS rec_psp, prob, bv
FROM session_attempts AS logged JOIN tied USING (purchase_group, attempt_number)
QUALIFY row_number() OVER (PARTITION BY purchase_group, attempt_number ORDER BY psp_order) = 1
