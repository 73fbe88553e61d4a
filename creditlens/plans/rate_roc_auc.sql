-- Exact ROC AUC of the interest rate against default: P(rate of a defaulter > rate of a non-defaulter), ties one half.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), r AS (
  SELECT loan_int_rate AS s, loan_status AS y FROM cur
  WHERE loan_status IN (0, 1) AND loan_int_rate IS NOT NULL AND NOT isnan(loan_int_rate)
), g AS (SELECT s, count_if(y = 1) AS pos, count_if(y = 0) AS neg FROM r GROUP BY s),
c AS (SELECT s, pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
FROM c
