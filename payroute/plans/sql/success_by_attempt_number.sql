SELECT least(attempt_number, 13) AS attempt_number, count(*) AS n, sum(success)::BIGINT AS n_success, avg(success) AS rate
FROM session_attempts GROUP BY 1
