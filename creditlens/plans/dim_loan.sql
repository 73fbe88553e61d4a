-- One row per distinct loan profile of current applications, keyed by its smallest application_id.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT min(application_id) AS loan_id, loan_intent, loan_grade, loan_amnt, loan_int_rate, loan_percent_income, loan_status
FROM cur GROUP BY loan_intent, loan_grade, loan_amnt, loan_int_rate, loan_percent_income, loan_status
