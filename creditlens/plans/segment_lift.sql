-- Segment default rate over the overall rate for age, housing, income and grade segmentations.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), s AS (
  SELECT flag,
         CASE WHEN person_age IS NULL THEN NULL WHEN person_age < 25 THEN '18-24' WHEN person_age < 35 THEN '25-34'
              WHEN person_age < 45 THEN '35-44' WHEN person_age < 55 THEN '45-54' ELSE '55+' END AS age_band,
         upper(trim(person_home_ownership)) AS home_ownership,
         CASE WHEN person_income IS NULL OR isnan(person_income) THEN NULL WHEN person_income < 30000 THEN '< 30k'
              WHEN person_income < 50000 THEN '30k-50k' WHEN person_income < 70000 THEN '50k-70k'
              WHEN person_income < 100000 THEN '70k-100k' ELSE '100k+' END AS income_band,
         upper(trim(loan_grade)) AS grade
  FROM cur
), o AS (SELECT avg(flag) AS overall FROM cur),
l AS (
  SELECT 'age_band' AS dimension, age_band AS segment, flag FROM s
  UNION ALL SELECT 'home_ownership', home_ownership, flag FROM s
  UNION ALL SELECT 'income_band', income_band, flag FROM s
  UNION ALL SELECT 'grade', grade, flag FROM s
)
SELECT dimension, segment, count(*)::BIGINT AS total, avg(flag) AS segment_rate,
       CASE WHEN (SELECT overall FROM o) <> 0 THEN avg(flag) / (SELECT overall FROM o) END AS lift
FROM l GROUP BY dimension, segment
