-- RENT minus OWN mean rate within grades having both, and the weighted overall gap.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), c AS (
  SELECT upper(trim(loan_grade)) AS grade, upper(trim(person_home_ownership)) AS home, loan_int_rate AS rate
  FROM cur WHERE loan_int_rate IS NOT NULL AND NOT isnan(loan_int_rate) AND loan_grade IS NOT NULL
), g AS (
  SELECT grade, count_if(home = 'RENT')::BIGINT AS rent_n, avg(CASE WHEN home = 'RENT' THEN rate END) AS rent_mean,
         count_if(home = 'OWN')::BIGINT AS own_n, avg(CASE WHEN home = 'OWN' THEN rate END) AS own_mean
  FROM c GROUP BY 1 HAVING count_if(home = 'RENT') > 0 AND count_if(home = 'OWN') > 0
), w AS (SELECT *, rent_mean - own_mean AS gap, (rent_n + own_n)::BIGINT AS weight FROM g)
SELECT * FROM w
UNION ALL
SELECT 'ALL', sum(rent_n)::BIGINT, NULL, sum(own_n)::BIGINT, NULL, sum(weight * gap) / sum(weight), sum(weight)::BIGINT FROM w
