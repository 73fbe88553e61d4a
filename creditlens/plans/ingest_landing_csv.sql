-- Accepted lines of the landing CSV exports, parsed under the fixed twelve-column schema (standard headers).
WITH l AS (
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
SELECT file_name, line_no, a1::INTEGER AS person_age, a2::DOUBLE AS person_income, a3 AS person_home_ownership,
       a4::DOUBLE AS person_emp_length, a5 AS loan_intent, a6 AS loan_grade, a7::DOUBLE AS loan_amnt,
       a8::DOUBLE AS loan_int_rate, a9::INTEGER AS loan_status, a10::DOUBLE AS loan_percent_income,
       a11 AS cb_person_default_on_file, a12::INTEGER AS cb_person_cred_hist_length
FROM t WHERE ok
