SELECT tx_id, psp, success, if(psp_order IS NULL, 'unknown_provider', 'priced') AS status,
       if(success = 1, fee_success, fee_failure) AS fee
FROM valid_attempts LEFT JOIN provider_fees USING (psp)
