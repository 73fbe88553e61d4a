-- Every declined application paired with every approved one that is alike.
WITH cur AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), final AS (
  SELECT application_id, upper(trim(decision)) AS decision FROM credit_decisions
  WHERE upper(trim(decision)) IN ('APPROVED', 'DECLINED')
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY decided_at DESC, upper(trim(decision)) DESC) = 1
), decided AS (
  SELECT application_id, decision, application_date AS day, person_age AS age, upper(trim(loan_grade)) AS grade,
         upper(trim(loan_intent)) AS intent, upper(trim(cb_person_default_on_file)) AS earlier,
         CASE WHEN NOT isnan(person_income) THEN person_income END AS income, CASE WHEN NOT isnan(loan_amnt) THEN loan_amnt END AS amount
  FROM cur JOIN final USING (application_id)
)
SELECT d.application_id, count(a.application_id)::BIGINT AS matches, coalesce(count_if(a.age > d.age), 0)::BIGINT AS older_matches,
       arg_min(a.application_id, {'i': abs(a.income - d.income), 'a': abs(a.amount - d.amount), 'id': a.application_id})
         FILTER (a.application_id IS NOT NULL) AS closest_id
FROM decided d LEFT JOIN decided a
  ON a.decision = 'APPROVED' AND a.grade = d.grade AND a.intent = d.intent AND a.earlier = d.earlier
 AND abs(date_diff('day', a.day, d.day)) <= 90
 AND 10 * abs(a.income - d.income) <= d.income AND 10 * abs(a.amount - d.amount) <= d.amount
WHERE d.decision = 'DECLINED'
GROUP BY d.application_id
