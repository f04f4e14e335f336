SELECT purchase_group, (attempt_number - 1) // 1000 AS page, n_rows,
       list({'tx_id': tx_id, 'psp': psp, 'success': success} ORDER BY attempt_number) AS attempts
FROM session_attempts GROUP BY ALL
