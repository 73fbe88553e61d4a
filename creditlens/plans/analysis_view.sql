-- Fact rows joined back to their customer and loan dimension rows.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), dc AS (
  SELECT min(application_id) AS customer_id, person_age, person_income, person_home_ownership, person_emp_length,
         cb_person_default_on_file, cb_person_cred_hist_length
  FROM cur GROUP BY ALL
), dl AS (
  SELECT min(application_id) AS loan_id, loan_intent, loan_grade, loan_amnt, loan_int_rate, loan_percent_income, loan_status
  FROM cur GROUP BY ALL
), f AS (
  SELECT c.application_id, dc.customer_id, dl.loan_id,
         (year(c.application_date) * 10000 + month(c.application_date) * 100 + day(c.application_date))::INTEGER AS date_id,
         c.loan_status, c.loan_amnt, c.loan_int_rate, c.loan_percent_income, c.flag AS default_flag
  FROM cur c
  JOIN dc ON c.person_age IS NOT DISTINCT FROM dc.person_age AND c.person_income IS NOT DISTINCT FROM dc.person_income
         AND c.person_home_ownership IS NOT DISTINCT FROM dc.person_home_ownership
         AND c.person_emp_length IS NOT DISTINCT FROM dc.person_emp_length
         AND c.cb_person_default_on_file IS NOT DISTINCT FROM dc.cb_person_default_on_file
         AND c.cb_person_cred_hist_length IS NOT DISTINCT FROM dc.cb_person_cred_hist_length
  JOIN dl ON c.loan_intent IS NOT DISTINCT FROM dl.loan_intent AND c.loan_grade IS NOT DISTINCT FROM dl.loan_grade
         AND c.loan_amnt IS NOT DISTINCT FROM dl.loan_amnt AND c.loan_int_rate IS NOT DISTINCT FROM dl.loan_int_rate
         AND c.loan_percent_income IS NOT DISTINCT FROM dl.loan_percent_income AND c.loan_status IS NOT DISTINCT FROM dl.loan_status
)
SELECT f.application_id, dc.person_age, dc.person_income, dc.person_home_ownership, dc.person_emp_length,
       dc.cb_person_default_on_file AS prior_default, dc.cb_person_cred_hist_length AS credit_history_years,
       dl.loan_intent, dl.loan_grade, dl.loan_amnt, dl.loan_int_rate, dl.loan_percent_income, f.default_flag
FROM f JOIN dc USING (customer_id) JOIN dl USING (loan_id)
