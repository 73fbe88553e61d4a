-- The five smallest application ids of the analysis view.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT application_id, person_age, person_income, person_home_ownership, person_emp_length,
       cb_person_default_on_file AS prior_default, cb_person_cred_hist_length AS credit_history_years,
       loan_intent, loan_grade, loan_amnt, loan_int_rate, loan_percent_income, flag AS default_flag
FROM cur ORDER BY application_id LIMIT 5
