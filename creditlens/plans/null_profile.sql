-- NULL counts per column of the customer and loan dimensions and the fact.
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
), dcn AS (
  SELECT customer_id, person_age, person_income, person_home_ownership, person_emp_length,
         cb_person_default_on_file AS prior_default, cb_person_cred_hist_length AS credit_history_years FROM dc
), u AS (
  SELECT 'dim_customer' AS table_name, column_name, n_null, (SELECT count(*) FROM dc) AS n_rows FROM (
    UNPIVOT (SELECT count_if(customer_id IS NULL) AS customer_id, count_if(person_age IS NULL) AS person_age,
                    count_if(person_income IS NULL) AS person_income, count_if(person_home_ownership IS NULL) AS person_home_ownership,
                    count_if(person_emp_length IS NULL) AS person_emp_length, count_if(prior_default IS NULL) AS prior_default,
                    count_if(credit_history_years IS NULL) AS credit_history_years FROM dcn)
    ON COLUMNS(*) INTO NAME column_name VALUE n_null)
  UNION ALL
  SELECT 'dim_loan', column_name, n_null, (SELECT count(*) FROM dl) FROM (
    UNPIVOT (SELECT count_if(loan_id IS NULL) AS loan_id, count_if(loan_intent IS NULL) AS loan_intent,
                    count_if(loan_grade IS NULL) AS loan_grade, count_if(loan_amnt IS NULL) AS loan_amnt,
                    count_if(loan_int_rate IS NULL) AS loan_int_rate, count_if(loan_percent_income IS NULL) AS loan_percent_income,
                    count_if(loan_status IS NULL) AS loan_status FROM dl)
    ON COLUMNS(*) INTO NAME column_name VALUE n_null)
  UNION ALL
  SELECT 'fact_credit', column_name, n_null, (SELECT count(*) FROM f) FROM (
    UNPIVOT (SELECT count_if(application_id IS NULL) AS application_id, count_if(customer_id IS NULL) AS customer_id,
                    count_if(loan_id IS NULL) AS loan_id, count_if(date_id IS NULL) AS date_id,
                    count_if(loan_status IS NULL) AS loan_status, count_if(loan_amnt IS NULL) AS loan_amnt,
                    count_if(loan_int_rate IS NULL) AS loan_int_rate, count_if(loan_percent_income IS NULL) AS loan_percent_income,
                    count_if(default_flag IS NULL) AS default_flag FROM f)
    ON COLUMNS(*) INTO NAME column_name VALUE n_null)
)
SELECT table_name, column_name, n_rows::BIGINT AS n_rows, n_null::BIGINT AS n_null, n_null * 1e2 / n_rows AS pct FROM u
