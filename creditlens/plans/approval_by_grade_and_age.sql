-- Final approval rate per loan grade within age group of current applications.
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
)
SELECT upper(trim(loan_grade)) AS grade,
       CASE WHEN person_age < 30 THEN 'under_30' WHEN person_age < 45 THEN '30_to_44' ELSE '45_plus' END AS age_group,
       count(*)::BIGINT AS decided, count_if(final_decision = 'APPROVED')::BIGINT AS approved,
       count_if(final_decision = 'APPROVED') / count(*) AS approval_rate
FROM cur JOIN fin USING (application_id)
WHERE person_age IS NOT NULL
GROUP BY 1, 2
