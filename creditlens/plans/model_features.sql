-- The eighteen model features and the label of each complete current application.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT application_id,
       [person_age::DOUBLE, person_income, person_emp_length, cb_person_cred_hist_length::DOUBLE,
        CASE WHEN cb_person_default_on_file = 'Y' THEN 1e0 ELSE 0e0 END,
        CASE WHEN person_home_ownership = 'MORTGAGE' THEN 1e0 ELSE 0e0 END,
        CASE WHEN person_home_ownership = 'OWN' THEN 1e0 ELSE 0e0 END,
        CASE WHEN person_home_ownership = 'RENT' THEN 1e0 ELSE 0e0 END,
        CASE WHEN loan_intent = 'EDUCATION' THEN 1e0 ELSE 0e0 END,
        CASE WHEN loan_intent = 'MEDICAL' THEN 1e0 ELSE 0e0 END,
        CASE WHEN loan_intent = 'VENTURE' THEN 1e0 ELSE 0e0 END,
        CASE WHEN loan_intent = 'PERSONAL' THEN 1e0 ELSE 0e0 END,
        CASE WHEN loan_intent = 'HOMEIMPROVEMENT' THEN 1e0 ELSE 0e0 END,
        CASE WHEN loan_intent = 'DEBTCONSOLIDATION' THEN 1e0 ELSE 0e0 END,
        coalesce(list_position(['A','B','C','D','E','F','G'], loan_grade), 0)::DOUBLE,
        loan_amnt, loan_int_rate, loan_percent_income] AS features,
       CASE WHEN loan_status = 1 THEN 1e0 ELSE 0e0 END AS label
FROM cur
WHERE person_age IS NOT NULL AND person_income IS NOT NULL AND NOT isnan(person_income)
  AND person_home_ownership IS NOT NULL AND person_emp_length IS NOT NULL AND NOT isnan(person_emp_length)
  AND loan_intent IS NOT NULL AND loan_grade IS NOT NULL AND loan_amnt IS NOT NULL AND NOT isnan(loan_amnt)
  AND loan_int_rate IS NOT NULL AND NOT isnan(loan_int_rate) AND loan_percent_income IS NOT NULL
  AND NOT isnan(loan_percent_income) AND cb_person_default_on_file IS NOT NULL AND cb_person_cred_hist_length IS NOT NULL
