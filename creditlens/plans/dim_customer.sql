-- One row per distinct customer profile of current applications, keyed by its smallest application_id.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT min(application_id) AS customer_id, person_age, person_income, person_home_ownership, person_emp_length,
       cb_person_default_on_file AS prior_default, cb_person_cred_hist_length AS credit_history_years
FROM cur GROUP BY person_age, person_income, person_home_ownership, person_emp_length, cb_person_default_on_file, cb_person_cred_hist_length
