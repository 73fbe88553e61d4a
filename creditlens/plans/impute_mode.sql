-- NULL categories of current applications filled with the commonest raw value (ties: smallest, binary order).
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), v AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file FROM cur)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
), m AS (
  SELECT column_name, value FROM (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value COLLATE "C") AS r
    FROM v GROUP BY column_name, value
  ) WHERE r = 1
)
SELECT application_id,
       coalesce(person_home_ownership, (SELECT value FROM m WHERE column_name = 'person_home_ownership')) AS person_home_ownership,
       coalesce(loan_intent, (SELECT value FROM m WHERE column_name = 'loan_intent')) AS loan_intent,
       coalesce(loan_grade, (SELECT value FROM m WHERE column_name = 'loan_grade')) AS loan_grade,
       coalesce(cb_person_default_on_file, (SELECT value FROM m WHERE column_name = 'cb_person_default_on_file')) AS cb_person_default_on_file
FROM cur
