-- The stored nodes, each with the position of its feature in a feature vector.
SELECT *, list_position([
  'amount', 'secured_3d', 'hour', 'day_of_week', 'day_of_month', 'is_weekend',
  'is_night', 'is_morning', 'is_afternoon', 'is_evening', 'in_germany', 'in_austria', 'in_switzerland',
  'is_visa', 'is_master', 'is_diners', 'n_previous_attempts', 'n_previous_failures',
  'tried_moneycard', 'tried_goldcard', 'tried_uk_card', 'tried_simplecard'
], feature) AS slot
FROM model_nodes
