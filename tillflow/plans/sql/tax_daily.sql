-- Daily tax mart per outlet, date and base type.
-- uses: tax_fact
SELECT m_user_id_user, m_cabang_id_cabang, raw_mart_tax_report_date AS mart_tax_report_date, raw_mart_tax_report_base_type AS mart_tax_report_base_type,
  CAST(SUM(raw_mart_tax_report_transaction_value) AS DECIMAL(38,8)) AS mart_tax_report_transaction_value,
  CAST(SUM(raw_mart_tax_report_tax_value) AS DECIMAL(38,8)) AS mart_tax_report_tax_value,
  CAST(SUM(raw_mart_tax_report_tax_product) AS DECIMAL(38,8)) AS mart_tax_report_tax_product
FROM tax_fact GROUP BY 1, 2, 3, 4
