-- Monthly tax mart from the daily tax mart.
-- uses: tax_daily
SELECT m_user_id_user, m_cabang_id_cabang, CAST(month(mart_tax_report_date) AS INTEGER) AS mart_tax_report_month,
  CAST(year(mart_tax_report_date) AS INTEGER) AS mart_tax_report_year, mart_tax_report_base_type,
  CAST(SUM(mart_tax_report_transaction_value) AS DECIMAL(38,8)) AS mart_tax_report_transaction_value,
  CAST(SUM(mart_tax_report_tax_value) AS DECIMAL(38,8)) AS mart_tax_report_tax_value,
  CAST(SUM(mart_tax_report_tax_product) AS DECIMAL(38,8)) AS mart_tax_report_tax_product
FROM tax_daily GROUP BY 1, 2, 3, 4, 5
