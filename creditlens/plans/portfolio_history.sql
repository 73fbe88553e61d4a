-- Every loan's standing at the end of every month, compared with the month before.
WITH s AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 'default' WHEN loan_status IS NULL OR days_past_due IS NULL OR days_past_due < 0 THEN NULL
                 WHEN days_past_due = 0 THEN 'current' WHEN days_past_due < 30 THEN '1-29' WHEN days_past_due < 60 THEN '30-59'
                 WHEN days_past_due < 90 THEN '60-89' ELSE '90+' END AS state
  FROM status_updates WHERE application_id IN (SELECT application_id FROM loan_applications)
), r AS (
  SELECT application_id, period, state, CASE WHEN outstanding_balance IS NULL OR isnan(outstanding_balance) THEN 0 ELSE outstanding_balance END AS bal
  FROM s WHERE state IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY application_id, period ORDER BY reported_at DESC, update_id DESC) = 1
), months AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(period)) FROM r), (SELECT date_trunc('month', max(period)) FROM r), INTERVAL 1 MONTH))::DATE AS month
), standing AS (
  SELECT m.month, r.application_id, arg_max(r.state, r.period) AS state, arg_max(r.bal, r.period) AS bal
  FROM months m JOIN r ON r.period < m.month + INTERVAL 1 MONTH GROUP BY ALL
), moved AS (
  SELECT coalesce(a.month, (b.month + INTERVAL 1 MONTH)::DATE) AS month, a.state AS now, b.state AS was, a.bal
  FROM standing a FULL JOIN standing b ON a.application_id = b.application_id AND b.month = a.month - INTERVAL 1 MONTH
), states AS (SELECT unnest(['current', '1-29', '30-59', '60-89', '90+', 'default']) AS state)
SELECT m.month, s.state, coalesce(count_if(v.now = s.state), 0)::BIGINT AS loans, coalesce(sum(v.bal) FILTER (v.now = s.state), 0)::DOUBLE AS balance,
       coalesce(count_if(v.now = s.state AND v.was IS DISTINCT FROM s.state), 0)::BIGINT AS entered,
       coalesce(count_if(v.was = s.state AND v.now IS DISTINCT FROM s.state), 0)::BIGINT AS exited
FROM months m CROSS JOIN states s LEFT JOIN moved v ON v.month = m.month GROUP BY ALL
