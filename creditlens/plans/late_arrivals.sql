-- Per application month: rows, rows landing more than 7 days after the application date, longest delay.
WITH d AS (
  SELECT date_trunc('month', application_date)::DATE AS month, (received_at::DATE - application_date) AS delay
  FROM loan_applications
)
SELECT month, count(*)::BIGINT AS n_rows, count_if(delay > 7)::BIGINT AS n_late, max(delay)::INTEGER AS max_delay_days,
       count_if(delay > 7) * 1e2 / count(*) AS p_late
FROM d GROUP BY 1
