SELECT row_number() OVER (ORDER BY tmsp NULLS LAST, tx_id) - 1 AS row_index, * FROM payment_attempts
