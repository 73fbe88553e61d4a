-- Monthly default and late rates, compared with the same month a year earlier.
WITH r AS (
  SELECT *, date_trunc('month', period)::DATE AS month FROM status_updates WHERE loan_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY application_id, date_trunc('month', period) ORDER BY reported_at DESC, update_id DESC) = 1
), m AS (
  SELECT month, count(*)::BIGINT AS loans, 100.0 * count_if(loan_status = 1) / count(*) AS default_rate,
         count_if(days_past_due >= 0) AS known, count_if(days_past_due > 0) AS late FROM r GROUP BY 1
), q AS (SELECT *, CASE WHEN known > 0 THEN 100.0 * late / known END AS late_rate FROM m),
i AS (
  SELECT month(month) AS name, CASE WHEN sum(known) > 0 AND (SELECT sum(late) FROM m) > 0
         THEN (sum(late) / sum(known)) / (SELECT sum(late) / sum(known) FROM m) END AS late_index FROM m GROUP BY 1
)
SELECT a.month, a.loans, a.default_rate, a.default_rate - b.default_rate AS default_change, a.late_rate, a.late_rate - b.late_rate AS late_change, i.late_index
FROM q a LEFT JOIN q b ON b.month = a.month - INTERVAL 1 YEAR JOIN i ON i.name = month(a.month)
