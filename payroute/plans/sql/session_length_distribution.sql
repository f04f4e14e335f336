SELECT n_rows AS n_attempts, count(*) AS n_sessions, count(*) / sum(count(*)) OVER () AS share
FROM session_attempts WHERE attempt_number = 1 GROUP BY n_rows
