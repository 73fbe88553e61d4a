-- Mean, sd, three-sigma bounds and outlier counts per numeric column (current applications).
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), n AS (SELECT count(*) AS n FROM cur), v AS (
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
o AS (SELECT v.column_name, count_if(s.sd > 0 AND abs((v.value - s.mean) / s.sd) > 3) AS k
      FROM v JOIN s USING (column_name) GROUP BY 1)
SELECT s.column_name, s.mean, s.sd, s.mean - 3 * s.sd AS lower, s.mean + 3 * s.sd AS upper,
       coalesce(o.k, 0)::BIGINT AS n_outliers, coalesce(o.k, 0) * 1e2 / (SELECT n FROM n) AS pct
FROM s LEFT JOIN o USING (column_name)
