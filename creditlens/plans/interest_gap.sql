-- Mean rate of incomes under 50k minus that of the rest (current applications with both values).
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), c AS (
  SELECT loan_int_rate AS rate, person_income AS income FROM cur
  WHERE loan_int_rate IS NOT NULL AND NOT isnan(loan_int_rate) AND person_income IS NOT NULL AND NOT isnan(person_income)
)
SELECT count_if(income < 50000)::BIGINT AS low_n, avg(CASE WHEN income < 50000 THEN rate END) AS low_mean,
       count_if(income >= 50000)::BIGINT AS rest_n, avg(CASE WHEN income >= 50000 THEN rate END) AS rest_mean,
       avg(CASE WHEN income < 50000 THEN rate END) - avg(CASE WHEN income >= 50000 THEN rate END) AS gap_points
FROM c
