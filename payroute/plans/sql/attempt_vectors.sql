-- Each attempt's features as one list.
SELECT purchase_group, attempt_number, [
  amount::DOUBLE, secured_3d, hour, day_of_week, day_of_month, is_weekend,
  is_night, is_morning, is_afternoon, is_evening, in_germany, in_austria, in_switzerland,
  is_visa, is_master, is_diners, n_previous_attempts, n_previous_failures,
  tried_moneycard, tried_goldcard, tried_uk_card, tried_simplecard
] AS x
FROM build_feature_table
