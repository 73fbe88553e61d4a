-- Current applications with numbers capped to the catalog bounds; NaN becomes NULL.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), c AS (
  SELECT application_id, person_age,
         CASE WHEN isnan(person_income) THEN NULL ELSE person_income END AS person_income,
         CASE WHEN isnan(person_emp_length) THEN NULL ELSE person_emp_length END AS person_emp_length,
         CASE WHEN isnan(loan_amnt) THEN NULL ELSE loan_amnt END AS loan_amnt,
         CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
         CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income
  FROM cur
)
SELECT application_id,
       (CASE WHEN person_age < 18 THEN 18 WHEN person_age > 100 THEN 100 ELSE person_age END)::INTEGER AS person_age,
       (CASE WHEN person_income < 0 THEN 0 WHEN person_income > 10000000 THEN 10000000 ELSE person_income END)::DOUBLE AS person_income,
       (CASE WHEN person_emp_length < 0 THEN 0 WHEN person_emp_length > 65 THEN 65 ELSE person_emp_length END)::DOUBLE AS person_emp_length,
       (CASE WHEN loan_amnt < 0 THEN 0 WHEN loan_amnt > 100000 THEN 100000 ELSE loan_amnt END)::DOUBLE AS loan_amnt,
       (CASE WHEN loan_int_rate < 0 THEN 0 WHEN loan_int_rate > 30 THEN 30 ELSE loan_int_rate END)::DOUBLE AS loan_int_rate,
       (CASE WHEN loan_percent_income < 0 THEN 0 WHEN loan_percent_income > 1 THEN 1 ELSE loan_percent_income END)::DOUBLE AS loan_percent_income,
       ((coalesce(person_age < 18 OR person_age > 100, false))::INTEGER
        + (coalesce(person_income < 0 OR person_income > 10000000, false))::INTEGER
        + (coalesce(person_emp_length < 0 OR person_emp_length > 65, false))::INTEGER
        + (coalesce(loan_amnt < 0 OR loan_amnt > 100000, false))::INTEGER
        + (coalesce(loan_int_rate < 0 OR loan_int_rate > 30, false))::INTEGER
        + (coalesce(loan_percent_income < 0 OR loan_percent_income > 1, false))::INTEGER)::INTEGER AS n_capped
FROM c
