-- Row counts the nightly pipeline's tables must have.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), s AS (
  SELECT flag,
         CASE WHEN person_age IS NULL THEN NULL WHEN person_age < 25 THEN '18-24' WHEN person_age < 35 THEN '25-34'
              WHEN person_age < 45 THEN '35-44' WHEN person_age < 55 THEN '45-54' ELSE '55+' END AS age_band,
         CASE WHEN person_income IS NULL OR isnan(person_income) THEN NULL WHEN person_income < 30000 THEN '< 30k'
              WHEN person_income < 50000 THEN '30k-50k' WHEN person_income < 70000 THEN '50k-70k'
              WHEN person_income < 100000 THEN '70k-100k' ELSE '100k+' END AS income_band,
         upper(trim(person_home_ownership)) AS home_ownership, upper(trim(loan_intent)) AS intent,
         upper(trim(loan_grade)) AS grade, upper(trim(cb_person_default_on_file)) AS prior_default
  FROM cur
), segs AS (
  SELECT 'age_band' AS dimension, age_band AS segment, flag FROM s
  UNION ALL SELECT 'income_band', income_band, flag FROM s
  UNION ALL SELECT 'home_ownership', home_ownership, flag FROM s
  UNION ALL SELECT 'intent', intent, flag FROM s
  UNION ALL SELECT 'grade', grade, flag FROM s
  UNION ALL SELECT 'prior_default', prior_default, flag FROM s
), r AS (
  SELECT dimension, segment, count(*)::BIGINT AS total, sum(flag)::BIGINT AS defaults, sum(flag) * 1e2 / count(*) AS default_rate
  FROM segs GROUP BY 1, 2
), l AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM landing_lines
), d AS (
  SELECT file_name, line_no, text,
         list_transform(regexp_extract_all(',' || text, ',((?:"[^"]*"|[^,"]|")*)', 1),
                        lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN f[2:-2] ELSE f END) AS f
  FROM l WHERE line_no > 1 AND text <> ''
), v AS (
  SELECT file_name, line_no, len(f) AS nf,
         nullif(f[1], '') AS a1, nullif(f[2], '') AS a2, nullif(f[3], '') AS a3, nullif(f[4], '') AS a4,
         nullif(f[5], '') AS a5, nullif(f[6], '') AS a6, nullif(f[7], '') AS a7, nullif(f[8], '') AS a8,
         nullif(f[9], '') AS a9, nullif(f[10], '') AS a10, nullif(f[11], '') AS a11, nullif(f[12], '') AS a12
  FROM d
), t AS (
  SELECT *,
    nf = 12
    AND (a1 IS NULL OR (regexp_full_match(a1, '-?[0-9]+') AND TRY_CAST(a1 AS INTEGER) IS NOT NULL))
    AND (a2 IS NULL OR (regexp_full_match(a2, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') AND isfinite(TRY_CAST(a2 AS DOUBLE))))
    AND (a4 IS NULL OR (regexp_full_match(a4, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') AND isfinite(TRY_CAST(a4 AS DOUBLE))))
    AND (a7 IS NULL OR (regexp_full_match(a7, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') AND isfinite(TRY_CAST(a7 AS DOUBLE))))
    AND (a8 IS NULL OR (regexp_full_match(a8, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') AND isfinite(TRY_CAST(a8 AS DOUBLE))))
    AND (a9 IS NULL OR (regexp_full_match(a9, '-?[0-9]+') AND TRY_CAST(a9 AS INTEGER) IS NOT NULL))
    AND (a10 IS NULL OR (regexp_full_match(a10, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') AND isfinite(TRY_CAST(a10 AS DOUBLE))))
    AND (a12 IS NULL OR (regexp_full_match(a12, '-?[0-9]+') AND TRY_CAST(a12 AS INTEGER) IS NOT NULL)) AS ok
  FROM v
)
SELECT 'raw_export' AS table_name, (SELECT count(*) FROM t WHERE ok)::BIGINT AS n_rows
UNION ALL SELECT 'dim_customer', count(*)::BIGINT FROM (SELECT DISTINCT person_age, person_income, person_home_ownership, person_emp_length, cb_person_default_on_file, cb_person_cred_hist_length FROM cur)
UNION ALL SELECT 'dim_loan', count(*)::BIGINT FROM (SELECT DISTINCT loan_intent, loan_grade, loan_amnt, loan_int_rate, loan_percent_income, loan_status FROM cur)
UNION ALL SELECT 'dim_date', count(DISTINCT application_date)::BIGINT FROM loan_applications
UNION ALL SELECT 'fact_credit', count(*)::BIGINT FROM cur
UNION ALL SELECT 'quality_audit', 21::BIGINT
UNION ALL SELECT 'risk_report', count(*)::BIGINT FROM r
