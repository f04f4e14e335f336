WITH reached AS (
  SELECT amount, count(*) OVER (ORDER BY amount) AS n_at_most, count(*) OVER () AS n FROM build_feature_table
), deciles AS (
  SELECT min(amount) AS decile FROM reached, range(1, 10) AS tenths(k) WHERE 10 * n_at_most >= k * n GROUP BY k
), sides AS (
  SELECT false AS new, * FROM build_feature_table UNION ALL BY NAME SELECT true AS new, * FROM request_features
), binned AS (
  SELECT new, (SELECT count(*) FROM deciles WHERE decile < sides.amount)::INT AS amount,
         COLUMNS('^(secured_3d|hour|day_of_.*|i[sn]_.*)$')
  FROM sides
), counts AS (
  SELECT feature, bin, count(*) FILTER (NOT new) AS n_logged, count(*) FILTER (new) AS n_new
  FROM (UNPIVOT binned ON COLUMNS(* EXCLUDE new) INTO NAME feature VALUE bin) GROUP BY feature, bin
), shares AS (
  SELECT *, (n_logged + 0.5) / (sum(n_logged) OVER bins + 0.5 * count(*) OVER bins) AS logged_share,
         (n_new + 0.5) / (sum(n_new) OVER bins + 0.5 * count(*) OVER bins) AS new_share
  FROM counts WINDOW bins AS (PARTITION BY feature) QUALIFY sum(n_logged) OVER bins > 0 AND sum(n_new) OVER bins > 0
)
SELECT *, sum((new_share - logged_share) * ln(new_share / logged_share)) OVER (PARTITION BY feature) AS psi FROM shares
