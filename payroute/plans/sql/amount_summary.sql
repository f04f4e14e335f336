SELECT count(amount) AS n, min(amount) AS min_amount, max(amount) AS max_amount,
       median(amount::DOUBLE) AS median_amount, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount
FROM payment_attempts
