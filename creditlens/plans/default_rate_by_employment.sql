-- Default rate per employment_band of current applications (latest received_at per application_id).
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT CASE WHEN person_emp_length IS NULL OR isnan(person_emp_length) THEN NULL WHEN person_emp_length < 1 THEN 'under 1 year' ELSE '1 year or more' END AS employment_band, count(*)::BIGINT AS total, sum(flag)::BIGINT AS defaults,
       sum(flag) * 1e2 / count(*) AS default_rate
FROM cur GROUP BY 1
