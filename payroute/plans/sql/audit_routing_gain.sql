WITH firsts AS (
  SELECT success, psp, rec_psp, prob,
         if(psp = rec_psp, count(*) OVER (PARTITION BY country, card, secured_3d)
                           / count(*) OVER (PARTITION BY country, card, secured_3d, psp), 0) AS w
  FROM recommend_for_attempts JOIN session_attempts USING (purchase_group, attempt_number, psp)
  WHERE attempt_number = 1 AND psp IN (SELECT psp FROM attempt_offers)
), valued AS (
  SELECT 'success' AS metric, w, success::DOUBLE AS y, prob AS m FROM firsts
  UNION ALL
  SELECT 'profit', w, if(success = 1, 10 - used.fee_success, -used.fee_failure),
         prob * (10 - advised.fee_success) - (1 - prob) * advised.fee_failure
  FROM firsts JOIN provider_fees AS used USING (psp) JOIN provider_fees AS advised ON advised.psp = rec_psp
)
SELECT metric, count(w) AS n, count(*) FILTER (w > 0) AS n_matched, avg(y) AS logged, avg(m) AS model_only,
       sum(w * y) / nullif(sum(w), 0) AS reweighted, avg(m + w * (y - m)) AS corrected, corrected - logged AS gain,
       stddev_samp(m + w * (y - m) - y) / sqrt(nullif(n, 0)) AS gain_se
FROM (VALUES ('success'), ('profit')) AS both_metrics(metric) LEFT JOIN valued USING (metric) GROUP BY metric
