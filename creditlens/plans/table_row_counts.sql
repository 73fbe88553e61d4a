-- Row count of each source table.
SELECT 'loan_applications' AS table_name, count(*)::BIGINT AS n_rows FROM loan_applications
UNION ALL SELECT 'credit_decisions', count(*)::BIGINT FROM credit_decisions
UNION ALL SELECT 'status_updates', count(*)::BIGINT FROM status_updates
UNION ALL SELECT 'landing_lines', count(*)::BIGINT FROM landing_lines
UNION ALL SELECT 'regional_indicators', count(*)::BIGINT FROM regional_indicators
