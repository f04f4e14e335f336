SELECT unnest([5, 10, 25, 50, 75, 90, 95]) AS pct,
       unnest(quantile_cont(amount::DOUBLE, [0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95])) AS value
FROM payment_attempts
