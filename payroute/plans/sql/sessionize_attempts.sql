SELECT purchase_group, attempt_number, tx_id, tmsp, transaction_key, new_group, group_id FROM session_attempts
