WITH reports AS (
  SELECT 'correlation_matrix' AS report, column_a || '|' || column_b AS item, ['r'] AS measures, [r]::DOUBLE[] AS figures
  FROM correlation_matrix
  UNION ALL
  SELECT 'amount_histogram', bin::VARCHAR, ['lo', 'hi', 'n'], [lo, hi, n]::DOUBLE[] FROM amount_histogram
  UNION ALL
  SELECT 'success_by_amount_bin', bin::VARCHAR, ['lo', 'hi', 'mid', 'n', 'rate'], [lo, hi, mid, n, rate]::DOUBLE[]
  FROM success_by_amount_bin
  UNION ALL
  SELECT 'amount_box_stats', success::VARCHAR, ['n', 'q1', 'median_amount', 'q3', 'whisker_lo', 'whisker_hi', 'n_outliers'],
         [n, q1, median_amount, q3, whisker_lo, whisker_hi, n_outliers]::DOUBLE[]
  FROM amount_box_stats
  UNION ALL
  SELECT 'session_length_distribution', n_attempts::VARCHAR, ['n_sessions', 'share'], [n_sessions, share]::DOUBLE[]
  FROM session_length_distribution
  UNION ALL
  SELECT 'success_by_attempt_number', attempt_number::VARCHAR, ['n', 'n_success', 'rate'], [n, n_success, rate]::DOUBLE[]
  FROM success_by_attempt_number
  UNION ALL
  SELECT 'provider_switch_rate', switched::VARCHAR, ['n_sessions', 'share'], [n_sessions, share]::DOUBLE[]
  FROM provider_switch_rate
  UNION ALL
  SELECT 'split_summary', split, ['n_sessions', 'n_successful', 'session_rate'],
         [n_sessions, n_successful, n_successful / nullif(n_sessions, 0)]::DOUBLE[]
  FROM side_sizes
)
SELECT report, item, unnest(measures) AS measure, unnest(figures) AS value FROM reports
