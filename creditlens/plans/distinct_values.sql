-- Every raw value, NULL included, of the four category columns with its row count.
SELECT 'person_home_ownership' AS column_name, person_home_ownership AS value, count(*)::BIGINT AS n_rows FROM loan_applications GROUP BY 2
UNION ALL SELECT 'loan_intent', loan_intent, count(*)::BIGINT FROM loan_applications GROUP BY 2
UNION ALL SELECT 'loan_grade', loan_grade, count(*)::BIGINT FROM loan_applications GROUP BY 2
UNION ALL SELECT 'cb_person_default_on_file', cb_person_default_on_file, count(*)::BIGINT FROM loan_applications GROUP BY 2
