SELECT purchase_group, attempt_number, tx_id, psp, success, prob
FROM session_attempts LEFT JOIN attempt_probabilities USING (purchase_group, attempt_number, psp)
