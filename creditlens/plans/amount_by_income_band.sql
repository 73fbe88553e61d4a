-- Mean loan amount per income band and its ratio to the lowest band (current applications).
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), b AS (
  SELECT CASE WHEN person_income < 30000 THEN '< 30k' WHEN person_income < 50000 THEN '30k-50k'
              WHEN person_income < 70000 THEN '50k-70k' WHEN person_income < 100000 THEN '70k-100k' ELSE '100k+' END AS income_band,
         CASE WHEN isnan(loan_amnt) THEN NULL ELSE loan_amnt END AS amount
  FROM cur WHERE person_income IS NOT NULL AND NOT isnan(person_income)
), g AS (SELECT income_band, count(amount)::BIGINT AS n_amount, avg(amount) AS mean_amount FROM b GROUP BY 1)
SELECT income_band, n_amount, mean_amount,
       CASE WHEN (SELECT mean_amount FROM g WHERE income_band = '< 30k') <> 0
            THEN mean_amount / (SELECT mean_amount FROM g WHERE income_band = '< 30k') END AS ratio_to_lowest
FROM g
