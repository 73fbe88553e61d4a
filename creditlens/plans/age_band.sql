-- Age band of each current application.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT application_id, person_age,
       CASE WHEN person_age IS NULL THEN NULL WHEN person_age < 25 THEN '18-24' WHEN person_age < 35 THEN '25-34'
            WHEN person_age < 45 THEN '35-44' WHEN person_age < 55 THEN '45-54' ELSE '55+' END AS age_band
FROM cur
