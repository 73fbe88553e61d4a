-- Current loan status from the latest usable servicer report, else the application's own.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), rep AS (
  SELECT * FROM status_updates WHERE loan_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY period DESC, reported_at DESC, update_id DESC) = 1
)
SELECT c.application_id, coalesce(CASE WHEN r.application_id IS NOT NULL THEN r.loan_status END, CASE WHEN r.application_id IS NULL THEN c.loan_status END) AS loan_status,
       CASE WHEN r.application_id IS NOT NULL THEN 'servicer' ELSE 'application' END AS status_source,
       r.period AS status_period, r.update_id
FROM cur c LEFT JOIN rep r USING (application_id)
