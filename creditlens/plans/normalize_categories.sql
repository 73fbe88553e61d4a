-- Category spellings mapped onto the documented lists; unmappable values become NULL.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), m AS (
  SELECT application_id, person_home_ownership AS h0, loan_intent AS i0, loan_grade AS g0, cb_person_default_on_file AS p0,
         regexp_replace(upper(person_home_ownership), '[\s\-_]', '', 'g') AS h,
         regexp_replace(upper(loan_intent), '[\s\-_]', '', 'g') AS i,
         regexp_replace(upper(loan_grade), '[\s\-_]', '', 'g') AS g,
         regexp_replace(upper(cb_person_default_on_file), '[\s\-_]', '', 'g') AS p
  FROM cur
), r AS (
  SELECT application_id, h0, i0, g0, p0,
         CASE WHEN h IN ('RENT','MORTGAGE','OWN','OTHER') THEN h END AS person_home_ownership,
         CASE WHEN i IN ('EDUCATION','MEDICAL','VENTURE','PERSONAL','HOMEIMPROVEMENT','DEBTCONSOLIDATION') THEN i END AS loan_intent,
         CASE WHEN g IN ('A','B','C','D','E','F','G') THEN g END AS loan_grade,
         CASE WHEN p IN ('Y','N') THEN p END AS cb_person_default_on_file
  FROM m
)
SELECT application_id, person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file,
       ((h0 IS NOT NULL AND person_home_ownership IS NULL)::INTEGER + (i0 IS NOT NULL AND loan_intent IS NULL)::INTEGER
        + (g0 IS NOT NULL AND loan_grade IS NULL)::INTEGER + (p0 IS NOT NULL AND cb_person_default_on_file IS NULL)::INTEGER)::INTEGER AS unmapped
FROM r
