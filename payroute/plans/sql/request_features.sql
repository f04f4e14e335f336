WITH parsed AS (
  SELECT DISTINCT *, try_strptime(regexp_replace(tmsp, ' +', ' '), '%d.%m.%Y %H:%M:%S') AS ts
  FROM checkout_requests
  WHERE regexp_full_match(tmsp, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} +([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)
SELECT request_id, amount, secured_3d,
       hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week, day(ts)::INT AS day_of_month,
       (isodow(ts) >= 6)::INT AS is_weekend,
       (hour(ts) <= 6)::INT AS is_night, (hour(ts) BETWEEN 7 AND 12)::INT AS is_morning,
       (hour(ts) BETWEEN 13 AND 18)::INT AS is_afternoon, (hour(ts) >= 19)::INT AS is_evening,
       (country = 'Germany')::INT AS in_germany, (country = 'Austria')::INT AS in_austria,
       (country = 'Switzerland')::INT AS in_switzerland,
       (card = 'Visa')::INT AS is_visa, (card = 'Master')::INT AS is_master, (card = 'Diners')::INT AS is_diners,
       0::BIGINT AS n_previous_attempts, 0::BIGINT AS n_previous_failures, 0::BIGINT AS tried_moneycard,
       0::BIGINT AS tried_goldcard, 0::BIGINT AS tried_uk_card, 0::BIGINT AS tried_simplecard
FROM parsed
WHERE year(ts) > 0 AND country IS NOT NULL AND amount IS NOT NULL AND card IS NOT NULL AND secured_3d IN (0, 1)
