SELECT psp, rec_psp, count(*) AS n, avg(success) AS success_rate, avg(own.bv) AS avg_logged_bv, avg(best.bv) AS avg_rec_bv
FROM recommend_for_attempts AS best
JOIN session_attempts USING (purchase_group, attempt_number, psp)
LEFT JOIN attempt_offers AS own USING (purchase_group, attempt_number, psp)
GROUP BY ALL
