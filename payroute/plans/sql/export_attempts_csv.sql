SELECT tx_id::VARCHAR AS tx_id, strftime(tmsp, '%Y-%m-%d %H:%M:%S.%f') AS tmsp, country,
       replace(amount::VARCHAR, '.', ',') AS amount, success::VARCHAR AS success, psp,
       secured_3d::VARCHAR AS secured_3d, card
FROM payment_attempts
