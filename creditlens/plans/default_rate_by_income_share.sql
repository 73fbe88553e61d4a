-- Default rate per above_30pct of current applications (latest received_at per application_id).
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT CASE WHEN loan_percent_income IS NULL OR isnan(loan_percent_income) THEN NULL ELSE loan_percent_income > 0.30 END AS above_30pct, count(*)::BIGINT AS total, sum(flag)::BIGINT AS defaults,
       sum(flag) * 1e2 / count(*) AS default_rate
FROM cur GROUP BY 1
