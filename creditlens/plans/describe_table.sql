-- Count, mean, sample sd and extremes of each raw column over all delivered rows (NaN as missing).
WITH v AS (
  SELECT CASE WHEN isnan(person_age) THEN NULL ELSE person_age::DOUBLE END AS person_age,
         CASE WHEN isnan(person_income) THEN NULL ELSE person_income END AS person_income,
         CASE WHEN isnan(person_emp_length) THEN NULL ELSE person_emp_length END AS person_emp_length,
         CASE WHEN isnan(loan_amnt) THEN NULL ELSE loan_amnt END AS loan_amnt,
         CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
         loan_status::DOUBLE AS loan_status,
         CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income,
         cb_person_cred_hist_length::DOUBLE AS cb_person_cred_hist_length,
         person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file
  FROM loan_applications
), num AS (
  UNPIVOT (SELECT person_age, person_income, person_emp_length, loan_amnt, loan_int_rate, loan_status,
                  loan_percent_income, cb_person_cred_hist_length FROM v)
  ON COLUMNS(*) INTO NAME column_name VALUE x
), txt AS (
  UNPIVOT (SELECT person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file FROM v)
  ON COLUMNS(*) INTO NAME column_name VALUE t
), num_names(column_name) AS (
  VALUES ('person_age'), ('person_income'), ('person_emp_length'), ('loan_amnt'), ('loan_int_rate'),
         ('loan_status'), ('loan_percent_income'), ('cb_person_cred_hist_length')
), txt_names(column_name) AS (
  VALUES ('person_home_ownership'), ('loan_intent'), ('loan_grade'), ('cb_person_default_on_file')
)
SELECT n.column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS sd,
       min(x) AS min_num, max(x) AS max_num, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
FROM num_names n LEFT JOIN num USING (column_name) GROUP BY n.column_name
UNION ALL
SELECT n.column_name, count(t)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       min(t COLLATE "C"), max(t COLLATE "C")
FROM txt_names n LEFT JOIN txt USING (column_name) GROUP BY n.column_name
