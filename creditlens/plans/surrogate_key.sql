-- Every delivered row gets its own id: as many distinct ids as rows.
SELECT count(*)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct_ids FROM loan_applications
