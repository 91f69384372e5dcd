-- Per date: the tax fact and the daily tax mart agree on transaction value, tax and product tax.
-- uses: tax_fact, tax_daily
WITH f AS (
  SELECT raw_mart_tax_report_date AS date, COUNT(*) AS fact_rows,
    CAST(SUM(raw_mart_tax_report_transaction_value) AS DECIMAL(38,8)) AS fact_transaction_value,
    CAST(SUM(raw_mart_tax_report_tax_value) AS DECIMAL(38,8)) AS fact_tax_value,
    CAST(SUM(raw_mart_tax_report_tax_product) AS DECIMAL(38,8)) AS fact_tax_product
  FROM tax_fact GROUP BY 1
), d AS (
  SELECT mart_tax_report_date AS date,
    CAST(SUM(mart_tax_report_transaction_value) AS DECIMAL(38,8)) AS daily_transaction_value,
    CAST(SUM(mart_tax_report_tax_value) AS DECIMAL(38,8)) AS daily_tax_value,
    CAST(SUM(mart_tax_report_tax_product) AS DECIMAL(38,8)) AS daily_tax_product
  FROM tax_daily GROUP BY 1
)
SELECT f.date, fact_rows, fact_transaction_value, daily_transaction_value, fact_tax_value, daily_tax_value,
  fact_tax_product, daily_tax_product,
  (fact_transaction_value IS NOT DISTINCT FROM daily_transaction_value AND fact_tax_value IS NOT DISTINCT FROM daily_tax_value
   AND fact_tax_product IS NOT DISTINCT FROM daily_tax_product) AS consistent
FROM f LEFT JOIN d ON d.date = f.date
