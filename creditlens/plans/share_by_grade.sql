-- Count and percentage of current applications per raw loan_grade value.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT loan_grade, count(*)::BIGINT AS total, count(*) * 1e2 / sum(count(*)) OVER () AS pct
FROM cur GROUP BY loan_grade
