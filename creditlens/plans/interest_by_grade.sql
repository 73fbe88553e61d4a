-- Interest-rate statistics per loan grade of current applications.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), r AS (
  SELECT upper(trim(loan_grade)) AS loan_grade, CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS rate FROM cur
)
SELECT loan_grade, count(*)::BIGINT AS total, count(rate)::BIGINT AS n_rate, avg(rate) AS mean_rate, stddev_samp(rate) AS sd_rate
FROM r GROUP BY 1
