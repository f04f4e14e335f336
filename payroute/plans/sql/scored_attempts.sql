-- The attempts that the model can score at their own provider, with the probability to nine decimals.
SELECT psp, tmsp::DATE AS attempt_date, success, round(prob, 9) AS prob
FROM session_attempts JOIN attempt_probabilities USING (purchase_group, attempt_number, psp)
