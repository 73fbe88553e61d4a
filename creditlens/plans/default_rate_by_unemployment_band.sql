-- Default rate by the regional unemployment rate known at application time.
WITH cur AS (
  SELECT *, CASE WHEN loan_status = 1 THEN 1 ELSE 0 END AS flag
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC) = 1
), ind AS (
  SELECT upper(trim(region_code)) AS region_code, period, published_at, unemployment_rate, cost_of_living_index, median_household_income
  FROM regional_indicators
), pick AS (
  SELECT c.application_id, i.period AS indicator_period, i.unemployment_rate, i.cost_of_living_index, i.median_household_income
  FROM cur c JOIN ind i ON i.region_code = upper(trim(c.branch_region)) AND i.published_at < (c.application_date + 1)::TIMESTAMP
  QUALIFY row_number() OVER (PARTITION BY c.application_id ORDER BY i.period DESC, i.published_at DESC, i.unemployment_rate DESC NULLS LAST) = 1
), e AS (
  SELECT c.application_id, upper(trim(c.branch_region)) AS region_code, p.indicator_period, p.unemployment_rate,
         p.cost_of_living_index, p.median_household_income, c.flag
  FROM cur c LEFT JOIN pick p USING (application_id)
)
SELECT CASE WHEN unemployment_rate IS NULL THEN NULL WHEN unemployment_rate < 4 THEN '< 4' WHEN unemployment_rate < 6 THEN '4-6'
            WHEN unemployment_rate < 8 THEN '6-8' ELSE '8+' END AS unemployment_band,
       count(*)::BIGINT AS total, sum(flag)::BIGINT AS defaults, sum(flag) * 1e2 / count(*) AS default_rate
FROM e GROUP BY 1
