SELECT purchase_group, attempt_number, tx_id, psp, node_no, score, (score > 0.5)::INT AS predicted
FROM session_attempts
LEFT JOIN (SELECT * FROM attempt_leaves WHERE fold = -1) AS leaves USING (purchase_group, attempt_number, psp)
