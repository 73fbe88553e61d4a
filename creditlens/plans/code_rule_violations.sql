-- Violations of the age, interest-rate and amount rules among current applications.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT 'invalid_age' AS rule, count(*)::BIGINT AS n_checked, count_if(person_age < 18 OR person_age > 100)::BIGINT AS violations FROM cur
UNION ALL SELECT 'invalid_interest_rate', count(*)::BIGINT, count_if(NOT isnan(loan_int_rate) AND (loan_int_rate < 0 OR loan_int_rate > 50))::BIGINT FROM cur
UNION ALL SELECT 'invalid_loan_amount', count(*)::BIGINT, count_if(NOT isnan(loan_amnt) AND loan_amnt <= 0)::BIGINT FROM cur
