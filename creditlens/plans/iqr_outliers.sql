-- Values strictly outside the 1.5 IQR fences of their column (interpolated quartiles, current applications).
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), v AS (
  SELECT application_id, column_name, value FROM (
    UNPIVOT (SELECT application_id,
                    person_age::DOUBLE AS person_age,
                    CASE WHEN isnan(person_income) THEN NULL ELSE person_income END AS person_income,
                    CASE WHEN isnan(person_emp_length) THEN NULL ELSE person_emp_length END AS person_emp_length,
                    CASE WHEN isnan(loan_amnt) THEN NULL ELSE loan_amnt END AS loan_amnt,
                    CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
                    CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income
             FROM cur)
    ON person_age, person_income, person_emp_length, loan_amnt, loan_int_rate, loan_percent_income
    INTO NAME column_name VALUE value)
), f AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY 1
)
SELECT v.application_id, v.column_name, v.value, f.q1, f.q3,
       f.q1 - 1.5 * (f.q3 - f.q1) AS lower, f.q3 + 1.5 * (f.q3 - f.q1) AS upper
FROM v JOIN f USING (column_name)
WHERE v.value < f.q1 - 1.5 * (f.q3 - f.q1) OR v.value > f.q3 + 1.5 * (f.q3 - f.q1)
