-- Pairwise-complete Pearson correlations of age, income and amount (current applications).
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), c AS (
  SELECT person_age::DOUBLE AS person_age,
         CASE WHEN isnan(person_income) THEN NULL ELSE person_income END AS person_income,
         CASE WHEN isnan(loan_amnt) THEN NULL ELSE loan_amnt END AS loan_amnt
  FROM cur
), p(col_a, col_b) AS (
  SELECT * FROM (VALUES ('person_age'), ('person_income'), ('loan_amnt')) a(x),
                (VALUES ('person_age'), ('person_income'), ('loan_amnt')) b(y)
), l AS (
  SELECT p.col_a, p.col_b,
         CASE p.col_a WHEN 'person_age' THEN person_age WHEN 'person_income' THEN person_income ELSE loan_amnt END AS a,
         CASE p.col_b WHEN 'person_age' THEN person_age WHEN 'person_income' THEN person_income ELSE loan_amnt END AS b
  FROM p, c
)
SELECT col_a, col_b, count_if(a IS NOT NULL AND b IS NOT NULL)::BIGINT AS n,
       CASE WHEN regr_sxx(a, b) > 0 AND regr_syy(a, b) > 0
            THEN CASE WHEN col_a = col_b THEN 1e0 ELSE regr_sxy(a, b) / sqrt(regr_sxx(a, b) * regr_syy(a, b)) END END AS r
FROM l GROUP BY col_a, col_b
