-- Yearly sales mart: calendar-year sums of the monthly mart.
-- uses: sales_monthly
SELECT m_user_id_user, m_cabang_id_cabang, mart_sales_dashboard_monthly_order_type AS mart_sales_dashboard_yearly_order_type, mart_sales_dashboard_monthly_year AS mart_sales_dashboard_yearly_year,
  CAST(SUM(mart_sales_dashboard_monthly_sales_value) AS DECIMAL(38,8)) AS mart_sales_dashboard_yearly_sales_value,
  CAST(SUM(mart_sales_dashboard_monthly_payment_value) AS DECIMAL(38,8)) AS mart_sales_dashboard_yearly_payment_value,
  CAST(SUM(mart_sales_dashboard_monthly_gross_value) AS DECIMAL(38,8)) AS mart_sales_dashboard_yearly_gross_value,
  CAST(SUM(mart_sales_dashboard_monthly_gross_sales) AS DECIMAL(38,8)) AS mart_sales_dashboard_yearly_gross_sales,
  CAST(SUM(mart_sales_dashboard_monthly_product_qty) AS DECIMAL(38,8)) AS mart_sales_dashboard_yearly_product_qty,
  CAST(SUM(mart_sales_dashboard_monthly_transaction) AS BIGINT) AS mart_sales_dashboard_yearly_transaction,
  CAST(SUM(mart_sales_dashboard_monthly_refund) AS DECIMAL(38,8)) AS mart_sales_dashboard_yearly_refund,
  CAST(SUM(mart_sales_dashboard_monthly_commission) AS DECIMAL(38,8)) AS mart_sales_dashboard_yearly_commission
FROM sales_monthly GROUP BY 1, 2, 3, 4
