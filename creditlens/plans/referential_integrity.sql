-- Decision and servicer-report keys checked against application ids.
WITH p AS (SELECT DISTINCT application_id FROM loan_applications),
d AS (SELECT DISTINCT application_id FROM credit_decisions),
s AS (SELECT DISTINCT application_id FROM status_updates)
SELECT 'credit_decisions.application_id' AS key_name, (SELECT count(*) FROM p)::BIGINT AS parent_keys, (SELECT count(*) FROM d)::BIGINT AS child_keys,
       (SELECT count(*) FROM d WHERE application_id NOT IN (SELECT application_id FROM p))::BIGINT AS orphans,
       (SELECT count(*) FROM p WHERE application_id NOT IN (SELECT application_id FROM d))::BIGINT AS unused
UNION ALL
SELECT 'status_updates.application_id', (SELECT count(*) FROM p)::BIGINT, (SELECT count(*) FROM s)::BIGINT,
       (SELECT count(*) FROM s WHERE application_id NOT IN (SELECT application_id FROM p))::BIGINT,
       (SELECT count(*) FROM p WHERE application_id NOT IN (SELECT application_id FROM s))::BIGINT
