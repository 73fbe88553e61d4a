-- Outstanding balance per grade from each current application's latest servicer report.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), rep AS (
  SELECT * FROM status_updates
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY period DESC, reported_at DESC, update_id DESC) = 1
), g AS (
  SELECT upper(trim(c.loan_grade)) AS grade, count(*)::BIGINT AS loans, coalesce(sum(r.outstanding_balance), 0) AS balance,
         count_if(r.loan_status = 1)::BIGINT AS defaulted_loans,
         coalesce(sum(CASE WHEN r.loan_status = 1 THEN r.outstanding_balance END), 0) AS defaulted_balance
  FROM cur c JOIN rep r USING (application_id) GROUP BY 1
)
SELECT *, CASE WHEN balance <> 0 THEN defaulted_balance / balance END AS default_share FROM g
