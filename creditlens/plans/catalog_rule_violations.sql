-- Violations of the catalog domains (ranges inclusive, exact value lists) and NULLs per raw column.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT 'person_age' AS column_name, count_if(person_age < 18 OR person_age > 100)::BIGINT AS violations, count_if(person_age IS NULL)::BIGINT AS n_null FROM cur
UNION ALL SELECT 'person_income', count_if(isnan(person_income) OR person_income < 0 OR person_income > 10000000)::BIGINT, count_if(person_income IS NULL)::BIGINT FROM cur
UNION ALL SELECT 'person_home_ownership', count_if(person_home_ownership NOT IN ('MORTGAGE','OWN','RENT','OTHER'))::BIGINT, count_if(person_home_ownership IS NULL)::BIGINT FROM cur
UNION ALL SELECT 'person_emp_length', count_if(isnan(person_emp_length) OR person_emp_length < 0 OR person_emp_length > 65)::BIGINT, count_if(person_emp_length IS NULL)::BIGINT FROM cur
UNION ALL SELECT 'loan_intent', count_if(loan_intent NOT IN ('EDUCATION','MEDICAL','VENTURE','PERSONAL','HOMEIMPROVEMENT','DEBTCONSOLIDATION'))::BIGINT, count_if(loan_intent IS NULL)::BIGINT FROM cur
UNION ALL SELECT 'loan_grade', count_if(loan_grade NOT IN ('A','B','C','D','E','F','G'))::BIGINT, count_if(loan_grade IS NULL)::BIGINT FROM cur
UNION ALL SELECT 'loan_amnt', count_if(isnan(loan_amnt) OR loan_amnt < 0 OR loan_amnt > 100000)::BIGINT, count_if(loan_amnt IS NULL)::BIGINT FROM cur
UNION ALL SELECT 'loan_int_rate', count_if(isnan(loan_int_rate) OR loan_int_rate < 0 OR loan_int_rate > 30)::BIGINT, count_if(loan_int_rate IS NULL)::BIGINT FROM cur
UNION ALL SELECT 'loan_status', count_if(loan_status NOT IN (0, 1))::BIGINT, count_if(loan_status IS NULL)::BIGINT FROM cur
UNION ALL SELECT 'loan_percent_income', count_if(isnan(loan_percent_income) OR loan_percent_income < 0 OR loan_percent_income > 1)::BIGINT, count_if(loan_percent_income IS NULL)::BIGINT FROM cur
UNION ALL SELECT 'cb_person_default_on_file', count_if(cb_person_default_on_file NOT IN ('Y','N'))::BIGINT, count_if(cb_person_default_on_file IS NULL)::BIGINT FROM cur
UNION ALL SELECT 'cb_person_cred_hist_length', count_if(cb_person_cred_hist_length < 0 OR cb_person_cred_hist_length > 50)::BIGINT, count_if(cb_person_cred_hist_length IS NULL)::BIGINT FROM cur
