SELECT request_id, if(place IS NULL, 'rejected', 'routed') AS status, psp AS rec_psp, prob, exp_cost, exp_revenue, bv
FROM (SELECT DISTINCT request_id FROM checkout_requests) AS requests
LEFT JOIN (SELECT * FROM score_providers WHERE place = 1) AS winners USING (request_id)
