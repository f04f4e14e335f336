-- Attempts without nulls whose flags are 0 or 1. Repeated rows all count.
SELECT * FROM payment_attempts
WHERE tmsp IS NOT NULL AND country IS NOT NULL AND amount IS NOT NULL AND psp IS NOT NULL
  AND card IS NOT NULL AND success IN (0, 1) AND secured_3d IN (0, 1)
