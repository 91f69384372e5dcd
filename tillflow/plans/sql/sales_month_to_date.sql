-- Month-to-date sums of the daily mart for 2024-02-15.
-- uses: sales_daily
SELECT m_user_id_user, m_cabang_id_cabang, mart_sales_dashboard_daily_order_type AS mart_sales_dashboard_monthly_order_type,
  2 AS mart_sales_dashboard_monthly_month, 2024 AS mart_sales_dashboard_monthly_year,
  CAST(SUM(mart_sales_dashboard_daily_sales_value) AS DECIMAL(38,8)) AS mart_sales_dashboard_monthly_sales_value,
  CAST(SUM(mart_sales_dashboard_daily_payment_value) AS DECIMAL(38,8)) AS mart_sales_dashboard_monthly_payment_value,
  CAST(SUM(mart_sales_dashboard_daily_gross_value) AS DECIMAL(38,8)) AS mart_sales_dashboard_monthly_gross_value,
  CAST(SUM(mart_sales_dashboard_daily_gross_sales) AS DECIMAL(38,8)) AS mart_sales_dashboard_monthly_gross_sales,
  CAST(SUM(mart_sales_dashboard_daily_product_qty) AS DECIMAL(38,8)) AS mart_sales_dashboard_monthly_product_qty,
  CAST(SUM(mart_sales_dashboard_daily_transaction) AS BIGINT) AS mart_sales_dashboard_monthly_transaction,
  CAST(SUM(mart_sales_dashboard_daily_refund) AS DECIMAL(38,8)) AS mart_sales_dashboard_monthly_refund,
  CAST(SUM(mart_sales_dashboard_daily_commission) AS DECIMAL(38,8)) AS mart_sales_dashboard_monthly_commission
FROM sales_daily WHERE mart_sales_dashboard_daily_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-15' GROUP BY 1, 2, 3
