-- Disparate impact and equal-opportunity difference of approvals by age group and housing type.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), fin AS (
  SELECT application_id, d AS final_decision FROM (
    SELECT application_id, upper(trim(decision)) AS d,
           row_number() OVER (PARTITION BY application_id ORDER BY decided_at DESC, (upper(trim(decision)) = 'DECLINED') DESC) AS r
    FROM credit_decisions WHERE upper(trim(decision)) IN ('APPROVED', 'DECLINED')
  ) WHERE r = 1
), d AS (
  SELECT CASE WHEN person_age < 25 THEN 'under_25' WHEN person_age < 45 THEN '25_to_44' WHEN person_age >= 45 THEN '45_plus' END AS age_g,
         upper(trim(person_home_ownership)) AS home_g,
         (final_decision = 'APPROVED')::INT AS approved, loan_status
  FROM cur JOIN fin USING (application_id)
), l AS (
  SELECT 'age' AS attribute, age_g AS group_value, approved, loan_status FROM d WHERE age_g IS NOT NULL
  UNION ALL SELECT 'home', home_g, approved, loan_status FROM d WHERE home_g IS NOT NULL
), g AS (
  SELECT attribute, group_value, count(*)::BIGINT AS decided, avg(approved) AS approval_rate,
         avg(CASE WHEN loan_status = 0 THEN approved END) AS good_rate
  FROM l GROUP BY 1, 2
), r AS (
  SELECT attribute, approval_rate AS ref_rate, good_rate AS ref_good FROM g
  WHERE (attribute = 'age' AND group_value = '25_to_44') OR (attribute = 'home' AND group_value = 'MORTGAGE')
)
SELECT g.attribute, g.group_value, g.decided, g.approval_rate,
       CASE WHEN r.ref_rate <> 0 THEN g.approval_rate / r.ref_rate END AS disparate_impact,
       g.good_rate, g.good_rate - r.ref_good AS equal_opportunity_diff
FROM g LEFT JOIN r USING (attribute)
