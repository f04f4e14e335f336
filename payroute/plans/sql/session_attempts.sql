-- Valid attempts with their session and their place in it.
WITH keyed AS (
  SELECT *, amount || '_' || country || '_' || card AS transaction_key FROM valid_attempts
), ordered AS (
  SELECT *, row_number() OVER in_key AS key_place,
         coalesce(epoch_us(tmsp) - epoch_us(lag(tmsp) OVER in_key) > 600000000, false) AS new_group
  FROM keyed WINDOW in_key AS (PARTITION BY transaction_key ORDER BY tmsp, tx_id)
), grouped AS (
  SELECT *, (sum(new_group::INT) OVER (PARTITION BY transaction_key ORDER BY key_place))::BIGINT AS group_id
  FROM ordered
)
SELECT *,
       transaction_key || '_' || strftime(min(tmsp) OVER whole, '%Y%m%d_%H%M%S') AS purchase_group,
       row_number() OVER so_far AS attempt_number,
       (sum(success) OVER so_far - success)::BIGINT AS n_previous_successes,
       count(*) OVER whole AS n_rows
FROM grouped
WINDOW whole AS (PARTITION BY transaction_key, group_id),
       so_far AS (PARTITION BY transaction_key, group_id ORDER BY key_place)
