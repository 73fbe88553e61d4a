-- 21 audit rows over current applications: missing values per raw column, z-score outliers, range rules.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), n AS (SELECT count(*)::BIGINT AS n FROM cur), m AS (
  SELECT count_if(person_age IS NULL) AS person_age, count_if(person_income IS NULL OR isnan(person_income)) AS person_income,
         count_if(person_home_ownership IS NULL) AS person_home_ownership,
         count_if(person_emp_length IS NULL OR isnan(person_emp_length)) AS person_emp_length,
         count_if(loan_intent IS NULL) AS loan_intent, count_if(loan_grade IS NULL) AS loan_grade,
         count_if(loan_amnt IS NULL OR isnan(loan_amnt)) AS loan_amnt, count_if(loan_int_rate IS NULL OR isnan(loan_int_rate)) AS loan_int_rate,
         count_if(loan_status IS NULL) AS loan_status, count_if(loan_percent_income IS NULL OR isnan(loan_percent_income)) AS loan_percent_income,
         count_if(cb_person_default_on_file IS NULL) AS cb_person_default_on_file,
         count_if(cb_person_cred_hist_length IS NULL) AS cb_person_cred_hist_length
  FROM cur
), v AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT person_age::DOUBLE AS person_age,
                    CASE WHEN isnan(person_income) THEN NULL ELSE person_income END AS person_income,
                    CASE WHEN isnan(person_emp_length) THEN NULL ELSE person_emp_length END AS person_emp_length,
                    CASE WHEN isnan(loan_amnt) THEN NULL ELSE loan_amnt END AS loan_amnt,
                    CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
                    CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income
             FROM cur)
    ON person_age, person_income, person_emp_length, loan_amnt, loan_int_rate, loan_percent_income
    INTO NAME column_name VALUE value)
), s AS (SELECT column_name, avg(value) AS mean, stddev_samp(value) AS sd FROM v GROUP BY 1),
z AS (SELECT v.column_name, count_if(s.sd > 0 AND abs((v.value - s.mean) / s.sd) > 3) AS k FROM v JOIN s USING (column_name) GROUP BY 1),
zs AS (SELECT s.column_name, coalesce(z.k, 0) AS k FROM s LEFT JOIN z USING (column_name))
SELECT 'missing' AS "check", subject, (SELECT n FROM n) AS n_checked, n_flagged::BIGINT AS n_flagged
FROM (UNPIVOT m ON COLUMNS(*) INTO NAME subject VALUE n_flagged)
UNION ALL SELECT 'zscore', column_name, (SELECT n FROM n), k::BIGINT FROM zs
UNION ALL SELECT 'rule', 'invalid_age', (SELECT n FROM n), count_if(person_age < 18 OR person_age > 100)::BIGINT FROM cur
UNION ALL SELECT 'rule', 'invalid_interest_rate', (SELECT n FROM n), count_if(NOT isnan(loan_int_rate) AND (loan_int_rate < 0 OR loan_int_rate > 50))::BIGINT FROM cur
UNION ALL SELECT 'rule', 'invalid_loan_amount', (SELECT n FROM n), count_if(NOT isnan(loan_amnt) AND loan_amnt <= 0)::BIGINT FROM cur
