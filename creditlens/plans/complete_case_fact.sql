-- Fact rows of current applications without a NULL raw attribute.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT application_id, loan_status, loan_amnt, loan_int_rate, loan_percent_income, flag AS default_flag
FROM cur
WHERE person_age IS NOT NULL AND person_income IS NOT NULL AND person_home_ownership IS NOT NULL AND person_emp_length IS NOT NULL
  AND loan_intent IS NOT NULL AND loan_grade IS NOT NULL AND loan_amnt IS NOT NULL AND loan_int_rate IS NOT NULL
  AND loan_status IS NOT NULL AND loan_percent_income IS NOT NULL AND cb_person_default_on_file IS NOT NULL
  AND cb_person_cred_hist_length IS NOT NULL
