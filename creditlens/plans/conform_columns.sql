-- Current applications' raw columns under warehouse names.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT application_id, person_age, person_income, person_home_ownership, person_emp_length, loan_intent, loan_grade,
       loan_amnt, loan_int_rate, loan_status, loan_percent_income, cb_person_default_on_file AS prior_default,
       cb_person_cred_hist_length AS credit_history_years
FROM cur
