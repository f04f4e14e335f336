-- The model's outcome for every session at each opportunity cost of the sweep.
SELECT c_percent, purchase_group, count(*) AS n_attempts, bool_or(succeeded) AS success, sum(fee) AS total_cost,
       if(bool_or(succeeded), 10, 0) - sum(fee) AS profit, sum(bv) AS expected_bv,
       max(psp) FILTER (step = 1) AS first_psp, max(psp) FILTER (step = 2) AS second_psp,
       count(*) FILTER (from_log) AS n_from_log
FROM replayed_steps GROUP BY ALL
