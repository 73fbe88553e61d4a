-- Repeatable 70/30 split of every application id: MD5('42:<id>'), first 8 hex digits, mod 100 below 70.
SELECT application_id, (('0x' || substr(md5('42:' || application_id::VARCHAR), 1, 8))::BIGINT % 100) < 70 AS in_train
FROM (SELECT DISTINCT application_id FROM loan_applications)
