-- Loan-purpose indicators; exact text.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT application_id,
       CASE WHEN loan_intent = 'EDUCATION' THEN 1e0 ELSE 0e0 END AS intent_education,
       CASE WHEN loan_intent = 'MEDICAL' THEN 1e0 ELSE 0e0 END AS intent_medical,
       CASE WHEN loan_intent = 'VENTURE' THEN 1e0 ELSE 0e0 END AS intent_venture,
       CASE WHEN loan_intent = 'PERSONAL' THEN 1e0 ELSE 0e0 END AS intent_personal,
       CASE WHEN loan_intent = 'HOMEIMPROVEMENT' THEN 1e0 ELSE 0e0 END AS intent_homeimprovement,
       CASE WHEN loan_intent = 'DEBTCONSOLIDATION' THEN 1e0 ELSE 0e0 END AS intent_debtconsolidation
FROM cur
