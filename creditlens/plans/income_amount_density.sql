-- Current applications per (income / 10,000, amount / 1,000) cell.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT floor(person_income / 10000)::BIGINT AS income_cell, floor(loan_amnt / 1000)::BIGINT AS amount_cell, count(*)::BIGINT AS n
FROM cur
WHERE person_income IS NOT NULL AND NOT isnan(person_income) AND loan_amnt IS NOT NULL AND NOT isnan(loan_amnt)
GROUP BY 1, 2
