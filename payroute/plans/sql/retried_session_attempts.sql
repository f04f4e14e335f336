SELECT purchase_group, attempt_number, tx_id, tmsp, psp, success, n_rows FROM session_attempts WHERE n_rows > 1
