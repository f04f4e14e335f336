SELECT purchase_group, attempt_number, tx_id, tmsp, psp, success, amount, secured_3d,
       hour(tmsp)::INT AS hour, (isodow(tmsp) - 1)::INT AS day_of_week, day(tmsp)::INT AS day_of_month,
       (isodow(tmsp) >= 6)::INT AS is_weekend,
       (hour(tmsp) <= 6)::INT AS is_night, (hour(tmsp) BETWEEN 7 AND 12)::INT AS is_morning,
       (hour(tmsp) BETWEEN 13 AND 18)::INT AS is_afternoon, (hour(tmsp) >= 19)::INT AS is_evening,
       (country = 'Germany')::INT AS in_germany, (country = 'Austria')::INT AS in_austria,
       (country = 'Switzerland')::INT AS in_switzerland,
       (card = 'Visa')::INT AS is_visa, (card = 'Master')::INT AS is_master, (card = 'Diners')::INT AS is_diners,
       attempt_number - 1 AS n_previous_attempts,
       attempt_number - 1 - n_previous_successes AS n_previous_failures,
       count(*) FILTER (psp = 'Moneycard') OVER earlier AS tried_moneycard,
       count(*) FILTER (psp = 'Goldcard') OVER earlier AS tried_goldcard,
       count(*) FILTER (psp = 'UK_Card') OVER earlier AS tried_uk_card,
       count(*) FILTER (psp = 'Simplecard') OVER earlier AS tried_simplecard
FROM session_attempts
WINDOW earlier AS (PARTITION BY purchase_group ORDER BY attempt_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
