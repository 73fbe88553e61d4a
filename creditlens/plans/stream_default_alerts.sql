-- Every loan's first serious report, paired with all reports on its applicant's loans known by then.
WITH cur AS (
  SELECT application_id, applicant_id FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), alerts AS (
  SELECT application_id, applicant_id, update_id, reported_at AS alerted_at
  FROM cur JOIN status_updates USING (application_id)
  WHERE loan_status = 1 OR days_past_due >= 90
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY reported_at, update_id) = 1
), owed AS (
  SELECT a.application_id, l.application_id AS loan,
         arg_max(CASE WHEN r.outstanding_balance IS NULL OR isnan(r.outstanding_balance) THEN 0 ELSE r.outstanding_balance END,
                 {'p': r.period, 'r': r.reported_at, 'u': r.update_id}) AS balance
  FROM alerts a JOIN cur l USING (applicant_id)
  JOIN status_updates r ON r.application_id = l.application_id AND r.reported_at <= a.alerted_at
  GROUP BY ALL
)
SELECT a.application_id, a.applicant_id, a.update_id, a.alerted_at, count(*)::BIGINT AS loans, sum(o.balance)::DOUBLE AS total_balance
FROM alerts a JOIN owed o USING (application_id)
GROUP BY ALL
