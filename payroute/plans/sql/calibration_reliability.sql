SELECT psp, least(floor(10 * prob), 9)::INT AS bin, count(*) AS n, sum(success)::BIGINT AS n_success,
       avg(prob) AS avg_prob, avg(success) AS success_rate
FROM scored_attempts GROUP BY ALL
