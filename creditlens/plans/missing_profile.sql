-- NULL-or-NaN count and percentage of every column of the delivered application table.
WITH m AS (
  SELECT count(*) AS n,
    count_if(application_id IS NULL) AS application_id, count_if(applicant_id IS NULL) AS applicant_id,
    count_if(application_date IS NULL) AS application_date, count_if(received_at IS NULL) AS received_at,
    count_if(source_file IS NULL) AS source_file, count_if(branch_region IS NULL) AS branch_region,
    count_if(person_age IS NULL) AS person_age,
    count_if(person_income IS NULL OR isnan(person_income)) AS person_income,
    count_if(person_home_ownership IS NULL) AS person_home_ownership,
    count_if(person_emp_length IS NULL OR isnan(person_emp_length)) AS person_emp_length,
    count_if(loan_intent IS NULL) AS loan_intent, count_if(loan_grade IS NULL) AS loan_grade,
    count_if(loan_amnt IS NULL OR isnan(loan_amnt)) AS loan_amnt,
    count_if(loan_int_rate IS NULL OR isnan(loan_int_rate)) AS loan_int_rate,
    count_if(loan_status IS NULL) AS loan_status,
    count_if(loan_percent_income IS NULL OR isnan(loan_percent_income)) AS loan_percent_income,
    count_if(cb_person_default_on_file IS NULL) AS cb_person_default_on_file,
    count_if(cb_person_cred_hist_length IS NULL) AS cb_person_cred_hist_length,
    count_if(notes IS NULL) AS notes
  FROM loan_applications
)
SELECT column_name, n_missing::BIGINT AS n_missing, n_missing * 1e2 / n AS pct
FROM (UNPIVOT m ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE n_missing)
