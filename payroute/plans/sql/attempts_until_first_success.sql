SELECT purchase_group, attempt_number, tx_id, psp, success FROM session_attempts WHERE n_previous_successes = 0
