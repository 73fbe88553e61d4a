-- Underwriting funnel per loan grade of current applications.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), fin AS (
  SELECT application_id, d AS final_decision FROM (
    SELECT application_id, upper(trim(decision)) AS d,
           row_number() OVER (PARTITION BY application_id ORDER BY decided_at DESC, (upper(trim(decision)) = 'DECLINED') DESC) AS r
    FROM credit_decisions WHERE upper(trim(decision)) IN ('APPROVED', 'DECLINED')
  ) WHERE r = 1
), ref AS (
  SELECT DISTINCT application_id FROM credit_decisions WHERE upper(trim(decision)) = 'REFERRED'
)
SELECT upper(trim(c.loan_grade)) AS grade, count(*)::BIGINT AS applications,
       count(ref.application_id)::BIGINT AS referred,
       count_if(fin.final_decision = 'APPROVED')::BIGINT AS approved,
       count_if(fin.final_decision = 'DECLINED')::BIGINT AS declined,
       count_if(fin.final_decision IS NULL)::BIGINT AS undecided
FROM cur c LEFT JOIN fin USING (application_id) LEFT JOIN ref USING (application_id)
GROUP BY 1
