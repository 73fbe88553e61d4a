-- Calendar attributes of every distinct application date.
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS date_id, year(d)::INTEGER AS year, month(d)::INTEGER AS month,
       day(d)::INTEGER AS day, d AS full_date, monthname(d) AS month_name, year(d) || '-Q' || quarter(d) AS quarter
FROM (SELECT DISTINCT application_date AS d FROM loan_applications WHERE application_date IS NOT NULL)
