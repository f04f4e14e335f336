SELECT tx_id, hour(tmsp)::INT AS hour, (isodow(tmsp) - 1)::INT AS day_of_week, day(tmsp)::INT AS day_of_month,
       (isodow(tmsp) >= 6)::INT AS is_weekend,
       CASE WHEN hour(tmsp) <= 6 THEN 'night' WHEN hour(tmsp) <= 12 THEN 'morning'
            WHEN hour(tmsp) <= 18 THEN 'afternoon' WHEN hour(tmsp) <= 23 THEN 'evening' END AS time_period,
       CASE WHEN hour(tmsp) < 6 THEN 'night' WHEN hour(tmsp) < 12 THEN 'morning'
            WHEN hour(tmsp) < 18 THEN 'afternoon' WHEN hour(tmsp) < 24 THEN 'evening' END AS time_period_left
FROM payment_attempts
