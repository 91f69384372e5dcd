-- Refund rows, rate and value per outlet and month.
-- uses: sales_fact
SELECT m_user_id_user, m_cabang_id_cabang, CAST(year(raw_mart_sales_dashboard_date) AS INTEGER) AS year, CAST(month(raw_mart_sales_dashboard_date) AS INTEGER) AS month,
  COUNT(*) AS fact_rows, COUNT(*) FILTER (WHERE raw_mart_sales_dashboard_is_refund) AS refund_rows,
  CAST(COUNT(*) FILTER (WHERE raw_mart_sales_dashboard_is_refund) AS DOUBLE) / COUNT(*) AS refund_rate,
  CAST(COALESCE(SUM(raw_mart_sales_dashboard_refund) FILTER (WHERE raw_mart_sales_dashboard_is_refund), 0) AS DECIMAL(38,8)) AS refund_value
FROM sales_fact GROUP BY 1, 2, 3, 4
