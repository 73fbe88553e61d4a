-- NULL categories of current applications filled with 'UNKNOWN'.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT application_id, coalesce(person_home_ownership, 'UNKNOWN') AS person_home_ownership,
       coalesce(loan_intent, 'UNKNOWN') AS loan_intent, coalesce(loan_grade, 'UNKNOWN') AS loan_grade,
       coalesce(cb_person_default_on_file, 'UNKNOWN') AS cb_person_default_on_file
FROM cur
