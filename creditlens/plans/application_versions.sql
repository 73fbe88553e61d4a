-- Versions of each application: a row opens one when any raw column differs from the row received before it.
WITH d AS (
  SELECT DISTINCT application_id, received_at, person_age, person_income, person_home_ownership, person_emp_length, loan_intent, loan_grade,
         loan_amnt, loan_int_rate, loan_status, loan_percent_income, cb_person_default_on_file, cb_person_cred_hist_length
  FROM loan_applications
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY received_at) AS n FROM d
), opened AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b ON a.application_id = b.application_id AND b.n = a.n - 1
  WHERE b.application_id IS NULL OR NOT (
    a.person_age IS NOT DISTINCT FROM b.person_age AND a.person_income IS NOT DISTINCT FROM b.person_income
    AND a.person_home_ownership IS NOT DISTINCT FROM b.person_home_ownership AND a.person_emp_length IS NOT DISTINCT FROM b.person_emp_length
    AND a.loan_intent IS NOT DISTINCT FROM b.loan_intent AND a.loan_grade IS NOT DISTINCT FROM b.loan_grade
    AND a.loan_amnt IS NOT DISTINCT FROM b.loan_amnt AND a.loan_int_rate IS NOT DISTINCT FROM b.loan_int_rate
    AND a.loan_status IS NOT DISTINCT FROM b.loan_status AND a.loan_percent_income IS NOT DISTINCT FROM b.loan_percent_income
    AND a.cb_person_default_on_file IS NOT DISTINCT FROM b.cb_person_default_on_file
    AND a.cb_person_cred_hist_length IS NOT DISTINCT FROM b.cb_person_cred_hist_length)
)
SELECT application_id, row_number() OVER w::INT AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       lead(received_at) OVER w IS NULL AS is_current, person_age, person_income, person_home_ownership, person_emp_length, loan_intent, loan_grade,
       loan_amnt, loan_int_rate, loan_status, loan_percent_income, cb_person_default_on_file, cb_person_cred_hist_length
FROM opened WINDOW w AS (PARTITION BY application_id ORDER BY received_at)
