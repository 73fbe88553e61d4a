-- Cumulative default share of each quarterly vintage by months on book.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), a AS (
  SELECT application_id, application_date, year(application_date) || '-Q' || quarter(application_date) AS vintage FROM cur
), r AS (
  SELECT a.vintage, a.application_id, u.loan_status,
         (year(u.period) * 12 + month(u.period)) - (year(a.application_date) * 12 + month(a.application_date)) AS m
  FROM status_updates u JOIN a USING (application_id)
), mx AS (SELECT vintage, max(m) AS max_m FROM r GROUP BY 1),
grid AS (SELECT vintage, unnest(range(0, max_m + 1)) AS months_on_book FROM mx WHERE max_m >= 0),
loans AS (SELECT vintage, count(*) AS loans FROM a GROUP BY 1)
SELECT g.vintage, g.months_on_book::INTEGER AS months_on_book, l.loans::BIGINT AS loans,
       (SELECT count(DISTINCT r.application_id) FROM r WHERE r.vintage = g.vintage AND r.loan_status = 1 AND r.m <= g.months_on_book)::BIGINT AS defaulted,
       (SELECT count(DISTINCT r.application_id) FROM r WHERE r.vintage = g.vintage AND r.loan_status = 1 AND r.m <= g.months_on_book) * 1e2 / l.loans AS cum_default_rate
FROM grid g JOIN loans l USING (vintage)
