-- Default rate per application month and its change from the previous calendar month.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), m AS (
  SELECT date_trunc('month', application_date)::DATE AS month, count(*)::BIGINT AS total, sum(flag)::BIGINT AS defaults,
         sum(flag) * 1e2 / count(*) AS default_rate
  FROM cur GROUP BY 1
)
SELECT m.month, m.total, m.defaults, m.default_rate, p.default_rate AS prev_rate, m.default_rate - p.default_rate AS change_points
FROM m LEFT JOIN m p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE
