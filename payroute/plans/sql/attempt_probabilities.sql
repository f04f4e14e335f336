-- Each attempt's calibrated chance of success at every provider of the model.
SELECT purchase_group, attempt_number, psp, avg(prob) AS prob FROM attempt_leaves WHERE fold BETWEEN 0 AND 4 GROUP BY ALL
