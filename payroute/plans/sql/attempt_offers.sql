-- Each attempt's business value at every candidate provider, for the flat basket.
SELECT *, prob * 200 * 0.05 - prob * fee_success - (1 - prob) * fee_failure - (1 - prob) * 0.04 * 200 AS bv
FROM attempt_probabilities JOIN provider_fees USING (psp)
