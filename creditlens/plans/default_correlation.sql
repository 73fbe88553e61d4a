-- Pearson correlation of each numeric attribute with the default flag (current applications).
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), v AS (
  SELECT column_name, value, flag FROM (
    UNPIVOT (SELECT flag::DOUBLE AS flag, person_age::DOUBLE AS person_age,
                    CASE WHEN isnan(person_income) THEN NULL ELSE person_income END AS person_income,
                    CASE WHEN isnan(person_emp_length) THEN NULL ELSE person_emp_length END AS person_emp_length,
                    cb_person_cred_hist_length::DOUBLE AS cb_person_cred_hist_length,
                    CASE WHEN isnan(loan_amnt) THEN NULL ELSE loan_amnt END AS loan_amnt,
                    CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
                    CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income
             FROM cur)
    ON person_age, person_income, person_emp_length, cb_person_cred_hist_length, loan_amnt, loan_int_rate, loan_percent_income
    INTO NAME column_name VALUE value)
)
SELECT column_name, count(*)::BIGINT AS n,
       CASE WHEN regr_sxx(flag, value) > 0 AND regr_syy(flag, value) > 0
            THEN regr_sxy(flag, value) / sqrt(regr_sxx(flag, value) * regr_syy(flag, value)) END AS r
FROM v GROUP BY 1
