-- Application ids delivered more than once, with versions, arrival span and the columns that differ.
WITH d AS (
  SELECT application_id, count(*) AS n_rows, min(received_at) AS first_received, max(received_at) AS last_received,
         count(DISTINCT applicant_id) + max((applicant_id IS NULL)::INT) AS c_applicant_id,
         count(DISTINCT application_date) + max((application_date IS NULL)::INT) AS c_application_date,
         count(DISTINCT branch_region) + max((branch_region IS NULL)::INT) AS c_branch_region,
         count(DISTINCT person_age) + max((person_age IS NULL)::INT) AS c_person_age,
         count(DISTINCT person_income) + max((person_income IS NULL)::INT) AS c_person_income,
         count(DISTINCT person_home_ownership) + max((person_home_ownership IS NULL)::INT) AS c_person_home_ownership,
         count(DISTINCT person_emp_length) + max((person_emp_length IS NULL)::INT) AS c_person_emp_length,
         count(DISTINCT loan_intent) + max((loan_intent IS NULL)::INT) AS c_loan_intent,
         count(DISTINCT loan_grade) + max((loan_grade IS NULL)::INT) AS c_loan_grade,
         count(DISTINCT loan_amnt) + max((loan_amnt IS NULL)::INT) AS c_loan_amnt,
         count(DISTINCT loan_int_rate) + max((loan_int_rate IS NULL)::INT) AS c_loan_int_rate,
         count(DISTINCT loan_status) + max((loan_status IS NULL)::INT) AS c_loan_status,
         count(DISTINCT loan_percent_income) + max((loan_percent_income IS NULL)::INT) AS c_loan_percent_income,
         count(DISTINCT cb_person_default_on_file) + max((cb_person_default_on_file IS NULL)::INT) AS c_cb_person_default_on_file,
         count(DISTINCT cb_person_cred_hist_length) + max((cb_person_cred_hist_length IS NULL)::INT) AS c_cb_person_cred_hist_length,
         count(DISTINCT notes) + max((notes IS NULL)::INT) AS c_notes
  FROM loan_applications GROUP BY application_id HAVING count(*) > 1
), v AS (
  SELECT application_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM loan_applications) GROUP BY 1
)
SELECT application_id, n_rows::BIGINT AS n_rows, n_versions::BIGINT AS n_versions, first_received, last_received,
       list_sort(list_filter([
         CASE WHEN c_applicant_id > 1 THEN 'applicant_id' END, CASE WHEN c_application_date > 1 THEN 'application_date' END,
         CASE WHEN c_branch_region > 1 THEN 'branch_region' END, CASE WHEN c_person_age > 1 THEN 'person_age' END,
         CASE WHEN c_person_income > 1 THEN 'person_income' END, CASE WHEN c_person_home_ownership > 1 THEN 'person_home_ownership' END,
         CASE WHEN c_person_emp_length > 1 THEN 'person_emp_length' END, CASE WHEN c_loan_intent > 1 THEN 'loan_intent' END,
         CASE WHEN c_loan_grade > 1 THEN 'loan_grade' END, CASE WHEN c_loan_amnt > 1 THEN 'loan_amnt' END,
         CASE WHEN c_loan_int_rate > 1 THEN 'loan_int_rate' END, CASE WHEN c_loan_status > 1 THEN 'loan_status' END,
         CASE WHEN c_loan_percent_income > 1 THEN 'loan_percent_income' END,
         CASE WHEN c_cb_person_default_on_file > 1 THEN 'cb_person_default_on_file' END,
         CASE WHEN c_cb_person_cred_hist_length > 1 THEN 'cb_person_cred_hist_length' END,
         CASE WHEN c_notes > 1 THEN 'notes' END], lambda x: x IS NOT NULL)) AS changed_columns
FROM d JOIN v USING (application_id)
