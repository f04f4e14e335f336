WITH lists AS (
  SELECT purchase_group, count(*) AS n_rows,
         list({'tx_id': tx_id, 'psp': psp, 'success': success} ORDER BY attempt_number) AS attempts
  FROM session_attempts GROUP BY purchase_group
)
SELECT purchase_group, amount, secured_3d, hour, day_of_week, day_of_month, is_weekend,
       is_night, is_morning, is_afternoon, is_evening, in_germany, in_austria, in_switzerland,
       is_visa, is_master, is_diners, n_rows, attempts
FROM build_feature_table JOIN lists USING (purchase_group) WHERE attempt_number = 1
