-- Missing numbers (NULL or NaN) of current applications filled with the column mean.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), c AS (
  SELECT application_id, CASE WHEN isnan(person_income) THEN NULL ELSE person_income END AS person_income,
         CASE WHEN isnan(person_emp_length) THEN NULL ELSE person_emp_length END AS person_emp_length,
         CASE WHEN isnan(loan_amnt) THEN NULL ELSE loan_amnt END AS loan_amnt,
         CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
         CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income
  FROM cur
), f AS (
  SELECT avg(person_income) AS fi, avg(person_emp_length) AS fe, avg(loan_amnt) AS fa,
         avg(loan_int_rate) AS fr, avg(loan_percent_income) AS fp FROM c
)
SELECT application_id, coalesce(person_income, fi) AS person_income, coalesce(person_emp_length, fe) AS person_emp_length,
       coalesce(loan_amnt, fa) AS loan_amnt, coalesce(loan_int_rate, fr) AS loan_int_rate,
       coalesce(loan_percent_income, fp) AS loan_percent_income
FROM c, f
