SELECT tx_id, tmsp, country, amount, success, psp, secured_3d, card,
       if(tx_id IN (SELECT tx_id FROM payment_attempts), 'updated', 'inserted') AS merge_action, update_id
FROM attempt_updates
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY received_at DESC, update_id DESC) = 1
UNION ALL
SELECT DISTINCT *, 'kept', NULL FROM payment_attempts WHERE tx_id NOT IN (SELECT tx_id FROM attempt_updates)
