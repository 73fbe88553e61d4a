-- Default rate of risk segments against their baselines (current applications).
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), c AS (
  SELECT flag, person_age AS age, upper(trim(person_home_ownership)) AS home,
         CASE WHEN isnan(person_income) THEN NULL ELSE person_income END AS income,
         CASE WHEN isnan(person_emp_length) THEN NULL ELSE person_emp_length END AS emp,
         upper(trim(cb_person_default_on_file)) AS prior,
         CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS sh
  FROM cur
), t AS (
  SELECT 'young' AS comparison, age < 25 AS seg, age >= 25 AS base, flag FROM c
  UNION ALL SELECT 'renter', home = 'RENT', home <> 'RENT', flag FROM c
  UNION ALL SELECT 'low_income', income < 30000, income >= 100000, flag FROM c
  UNION ALL SELECT 'short_employment', emp < 1, emp >= 1, flag FROM c
  UNION ALL SELECT 'prior_default', prior = 'Y', prior = 'N', flag FROM c
  UNION ALL SELECT 'high_share', sh > 0.30, sh <= 0.30, flag FROM c
), a AS (
  SELECT comparison, count_if(seg)::BIGINT AS segment_rows, avg(CASE WHEN seg THEN flag END) AS segment_rate,
         count_if(base)::BIGINT AS baseline_rows, avg(CASE WHEN base THEN flag END) AS baseline_rate
  FROM t GROUP BY 1
)
SELECT *, CASE WHEN baseline_rate <> 0 THEN segment_rate / baseline_rate END AS risk_ratio FROM a
