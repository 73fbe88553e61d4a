-- Default rate per income band of current applications, with the band's position.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), banded AS (
  SELECT flag,
         CASE WHEN person_income IS NULL OR isnan(person_income) THEN NULL
              WHEN person_income < 30000 THEN 1 WHEN person_income < 50000 THEN 2
              WHEN person_income < 70000 THEN 3 WHEN person_income < 100000 THEN 4 ELSE 5 END AS band_order
  FROM cur
)
SELECT CASE band_order WHEN 1 THEN '< 30k' WHEN 2 THEN '30k-50k' WHEN 3 THEN '50k-70k'
                       WHEN 4 THEN '70k-100k' WHEN 5 THEN '100k+' END AS income_band,
       band_order::INTEGER AS band_order, count(*)::BIGINT AS total, sum(flag)::BIGINT AS defaults,
       sum(flag) * 1e2 / count(*) AS default_rate
FROM banded GROUP BY band_order
