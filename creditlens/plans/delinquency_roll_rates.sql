-- Moves between the payment states of consecutive deciding reports.
WITH s AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 'default' WHEN loan_status IS NULL OR days_past_due IS NULL OR days_past_due < 0 THEN NULL
                 WHEN days_past_due = 0 THEN 'current' WHEN days_past_due < 30 THEN '1-29' WHEN days_past_due < 60 THEN '30-59'
                 WHEN days_past_due < 90 THEN '60-89' ELSE '90+' END AS state
  FROM status_updates
), r AS (
  SELECT * FROM s WHERE state IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY application_id, period ORDER BY reported_at DESC, update_id DESC) = 1
), m AS (
  SELECT state AS from_state, lead(state) OVER (PARTITION BY application_id ORDER BY period) AS to_state FROM r
)
, c AS (SELECT from_state, to_state, count(*)::BIGINT AS moves FROM m WHERE to_state IS NOT NULL GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_state) AS share FROM c
