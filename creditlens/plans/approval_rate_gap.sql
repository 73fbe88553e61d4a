-- Approval rate under 30 against 45 and over, from final decisions of current applications.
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
), decided AS (
  SELECT CASE WHEN person_age < 30 THEN 'under_30' WHEN person_age >= 45 THEN '45_plus' END AS age_group, final_decision
  FROM cur JOIN fin USING (application_id)
), g AS (
  SELECT age_group, count(final_decision)::BIGINT AS decided, count_if(final_decision = 'APPROVED')::BIGINT AS approved,
         count_if(final_decision = 'APPROVED') / nullif(count(final_decision), 0) AS approval_rate
  FROM (VALUES ('under_30'), ('45_plus')) AS groups(age_group) LEFT JOIN decided USING (age_group)
  GROUP BY 1
)
SELECT *, approval_rate / nullif((SELECT approval_rate FROM g WHERE age_group = '45_plus'), 0) AS ratio_to_45_plus
FROM g
