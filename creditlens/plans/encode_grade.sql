-- Grades A to G as 1 to 7, anything else 0.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT application_id, coalesce(list_position(['A','B','C','D','E','F','G'], loan_grade), 0)::DOUBLE AS grade FROM cur
