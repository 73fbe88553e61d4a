-- The published current-applications table.
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) AS r FROM loan_applications
) WHERE r = 1
