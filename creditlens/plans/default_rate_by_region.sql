-- Default rate per normalised branch region of current applications.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT upper(trim(branch_region)) AS region_code, count(*)::BIGINT AS total, sum(flag)::BIGINT AS defaults,
       sum(flag) * 1e2 / count(*) AS default_rate
FROM cur GROUP BY 1
