-- Housing indicators; exact text.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
)
SELECT application_id, CASE WHEN person_home_ownership = 'MORTGAGE' THEN 1e0 ELSE 0e0 END AS home_mortgage,
       CASE WHEN person_home_ownership = 'OWN' THEN 1e0 ELSE 0e0 END AS home_own,
       CASE WHEN person_home_ownership = 'RENT' THEN 1e0 ELSE 0e0 END AS home_rent
FROM cur
