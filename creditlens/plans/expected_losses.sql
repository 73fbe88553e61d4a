-- Balance per grade and state times the share of such reports that were followed by a default within twelve months.
WITH cur AS (
  SELECT application_id, upper(trim(loan_grade)) AS grade FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), s AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 'default' WHEN loan_status IS NULL OR days_past_due IS NULL OR days_past_due < 0 THEN NULL
                 WHEN days_past_due = 0 THEN 'current' WHEN days_past_due < 30 THEN '1-29' WHEN days_past_due < 60 THEN '30-59'
                 WHEN days_past_due < 90 THEN '60-89' ELSE '90+' END AS state
  FROM status_updates JOIN cur USING (application_id)
), r AS (
  SELECT * FROM s WHERE state IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY application_id, period ORDER BY reported_at DESC, update_id DESC) = 1
), book AS (
  SELECT grade, state, count(*)::BIGINT AS loans,
         sum(CASE WHEN outstanding_balance IS NULL OR isnan(outstanding_balance) THEN 0 ELSE outstanding_balance END) AS balance
  FROM (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY period DESC) = 1) GROUP BY ALL
), past AS (
  SELECT grade, state, count(*)::BIGINT AS observed,
         count_if(EXISTS (SELECT 1 FROM r d WHERE d.application_id = r.application_id AND d.state = 'default'
                          AND d.period > r.period AND d.period <= r.period + INTERVAL 12 MONTH))::BIGINT AS defaulted
  FROM r WHERE period <= (SELECT max(period) FROM r) - INTERVAL 12 MONTH GROUP BY ALL
), both_sides AS (
  SELECT b.*, coalesce(p.observed, 0) AS observed, coalesce(p.defaulted, 0) AS defaulted,
         CASE WHEN b.state = 'default' THEN 1.0 WHEN p.observed > 0 THEN p.defaulted / p.observed END::DOUBLE AS default_probability
  FROM book b LEFT JOIN past p ON b.grade IS NOT DISTINCT FROM p.grade AND b.state = p.state
)
SELECT *, balance * default_probability AS expected_loss FROM both_sides
