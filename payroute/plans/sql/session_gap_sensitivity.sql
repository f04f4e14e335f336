WITH paused AS (
  SELECT transaction_key, key_place, success, unnest([60, 300, 600, 1800]) AS gap_seconds,
         epoch_us(tmsp) - epoch_us(lag(tmsp) OVER (PARTITION BY transaction_key ORDER BY key_place)) AS pause
  FROM session_attempts
), grouped AS (
  SELECT *, count(*) FILTER (pause > gap_seconds * 1e6)
            OVER (PARTITION BY gap_seconds, transaction_key ORDER BY key_place) AS group_id
  FROM paused
), sessions AS (
  SELECT gap_seconds, count(*) AS n_rows, max(key_place) - min(key_place) FILTER (success = 1) AS after_success
  FROM grouped GROUP BY gap_seconds, transaction_key, group_id
)
SELECT gap_seconds, count(n_rows) AS n_sessions, count(*) FILTER (n_rows > 1) AS n_multi,
       count(after_success) AS n_successful, coalesce(sum(after_success), 0)::BIGINT AS n_after_success,
       coalesce(max(n_rows), 0) AS max_rows
FROM (VALUES (60), (300), (600), (1800)) AS gaps(gap_seconds) LEFT JOIN sessions USING (gap_seconds) GROUP BY gap_seconds
