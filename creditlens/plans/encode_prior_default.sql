-- 1.0 when the earlier-default flag is exactly 'Y'.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT application_id, CASE WHEN cb_person_default_on_file = 'Y' THEN 1e0 ELSE 0e0 END AS prior_default FROM cur
