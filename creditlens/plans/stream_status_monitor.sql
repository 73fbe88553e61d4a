-- Per period: loans whose deciding report (latest reported_at, then update_id) exists, and how many defaulted.
WITH d AS (
  SELECT * FROM status_updates WHERE loan_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY period, application_id ORDER BY reported_at DESC, update_id DESC) = 1
)
SELECT period, count(*)::BIGINT AS loans, count_if(loan_status = 1)::BIGINT AS defaulted,
       count_if(loan_status = 1) * 1e2 / count(*) AS default_rate
FROM d GROUP BY 1
