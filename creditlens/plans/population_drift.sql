-- Population stability of each attribute per quarter against the applications of 2022.
WITH cur AS (
  SELECT *, CASE WHEN year(application_date) = 2022 THEN 'baseline' WHEN year(application_date) > 2022
            THEN year(application_date) || '-Q' || quarter(application_date) END AS p
  FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), nums AS (
  SELECT p, 'person_age' AS attribute, CASE WHEN NOT isnan(person_age::DOUBLE) THEN person_age::DOUBLE END AS v FROM cur UNION ALL
  SELECT p, 'person_income' AS attribute, CASE WHEN NOT isnan(person_income::DOUBLE) THEN person_income::DOUBLE END AS v FROM cur UNION ALL
  SELECT p, 'person_emp_length' AS attribute, CASE WHEN NOT isnan(person_emp_length::DOUBLE) THEN person_emp_length::DOUBLE END AS v FROM cur UNION ALL
  SELECT p, 'cb_person_cred_hist_length' AS attribute, CASE WHEN NOT isnan(cb_person_cred_hist_length::DOUBLE) THEN cb_person_cred_hist_length::DOUBLE END AS v FROM cur UNION ALL
  SELECT p, 'loan_amnt' AS attribute, CASE WHEN NOT isnan(loan_amnt::DOUBLE) THEN loan_amnt::DOUBLE END AS v FROM cur UNION ALL
  SELECT p, 'loan_int_rate' AS attribute, CASE WHEN NOT isnan(loan_int_rate::DOUBLE) THEN loan_int_rate::DOUBLE END AS v FROM cur UNION ALL
  SELECT p, 'loan_percent_income' AS attribute, CASE WHEN NOT isnan(loan_percent_income::DOUBLE) THEN loan_percent_income::DOUBLE END AS v FROM cur
), upto AS (
  SELECT attribute, v, count(*) OVER (PARTITION BY attribute ORDER BY v) AS below, count(*) OVER (PARTITION BY attribute) AS n
  FROM nums WHERE p = 'baseline' AND v IS NOT NULL
), cuts AS (
  SELECT DISTINCT attribute, cut FROM (
    SELECT attribute, k, min(v) AS cut FROM upto, range(1, 10) t(k) WHERE below * 10 >= k * n GROUP BY ALL)
), groups AS (
  SELECT n.p, n.attribute, CASE WHEN n.v IS NOT NULL THEN (SELECT count(*) FROM cuts c WHERE c.attribute = n.attribute AND c.cut < n.v)::VARCHAR END AS g FROM nums n
  UNION ALL
  SELECT p, 'cb_person_default_on_file' AS attribute, upper(trim(cb_person_default_on_file)) AS g FROM cur UNION ALL
  SELECT p, 'person_home_ownership' AS attribute, upper(trim(person_home_ownership)) AS g FROM cur UNION ALL
  SELECT p, 'loan_intent' AS attribute, upper(trim(loan_intent)) AS g FROM cur UNION ALL
  SELECT p, 'loan_grade' AS attribute, upper(trim(loan_grade)) AS g FROM cur
), c AS (
  SELECT p, attribute, g, count(*) AS rows, sum(count(*)) OVER (PARTITION BY p, attribute) AS n FROM groups WHERE p IS NOT NULL GROUP BY p, attribute, g
), quarters AS (SELECT DISTINCT p, attribute, n FROM c WHERE p <> 'baseline'),
pairs AS (
  SELECT DISTINCT q.p, q.attribute, q.n, c.g FROM quarters q JOIN c ON c.attribute = q.attribute AND c.p IN (q.p, 'baseline')
), shares AS (
  SELECT x.*, greatest(coalesce(a.rows / a.n, 0), 0.0001) AS q, greatest(coalesce(b.rows / b.n, 0), 0.0001) AS b
  FROM pairs x LEFT JOIN c a ON a.p = x.p AND a.attribute = x.attribute AND a.g IS NOT DISTINCT FROM x.g
  LEFT JOIN c b ON b.p = 'baseline' AND b.attribute = x.attribute AND b.g IS NOT DISTINCT FROM x.g
)
SELECT p AS quarter, attribute, n::BIGINT AS n, CASE WHEN EXISTS (SELECT 1 FROM c WHERE p = 'baseline') THEN sum((q - b) * ln(q / b)) END AS drift
FROM shares GROUP BY ALL
