-- Daily decision counts, each decision_id counted once.
WITH d AS (
  SELECT DISTINCT ON (decision_id) decision_id, decided_at::DATE AS day, upper(trim(decision)) AS dec FROM credit_decisions
), g AS (
  SELECT day, count(*)::BIGINT AS decisions, count_if(coalesce(dec = 'APPROVED', false))::BIGINT AS approved,
         count_if(coalesce(dec = 'DECLINED', false))::BIGINT AS declined, count_if(coalesce(dec = 'REFERRED', false))::BIGINT AS referred,
         count_if(dec IS NULL OR dec NOT IN ('APPROVED', 'DECLINED', 'REFERRED'))::BIGINT AS other
  FROM d GROUP BY 1
)
SELECT *, CASE WHEN approved + declined > 0 THEN approved / (approved + declined) END AS approval_share FROM g
