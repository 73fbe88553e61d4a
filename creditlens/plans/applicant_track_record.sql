-- Every application paired with its applicant's earlier loans, and these with the reports known on its date.
WITH cur AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), pairs AS (
  SELECT a.application_id, a.application_date AS known_on, l.application_id AS loan
  FROM cur a JOIN cur l ON a.applicant_id = l.applicant_id AND l.application_date < a.application_date
), per_loan AS (
  SELECT p.application_id, p.loan, count(r.update_id) > 0 AS reported, coalesce(bool_or(r.loan_status = 1), false) AS defaulted,
         arg_max(CASE WHEN r.outstanding_balance IS NULL OR isnan(r.outstanding_balance) THEN 0 ELSE r.outstanding_balance END,
                 {'p': r.period, 'r': r.reported_at, 'u': r.update_id}) FILTER (r.update_id IS NOT NULL) AS balance
  FROM pairs p LEFT JOIN status_updates r ON r.application_id = p.loan AND r.reported_at < p.known_on::TIMESTAMP
  GROUP BY ALL
)
SELECT c.application_id, count(p.loan)::BIGINT AS prior_loans, coalesce(count_if(p.reported), 0)::BIGINT AS prior_reported,
       coalesce(count_if(p.defaulted), 0)::BIGINT AS prior_defaults, coalesce(sum(p.balance), 0)::DOUBLE AS prior_balance
FROM cur c LEFT JOIN per_loan p USING (application_id) GROUP BY c.application_id
