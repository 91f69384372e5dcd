-- Trading days and average sales per outlet and hour of day.
-- uses: sales_hourly
SELECT m_user_id_user, m_cabang_id_cabang, mart_sales_dashboard_hourly_hour AS hour, COUNT(DISTINCT mart_sales_dashboard_hourly_date) AS days,
  CAST(SUM(mart_sales_dashboard_hourly_sales_value) AS DECIMAL(38,8)) AS sales_value,
  CAST(SUM(mart_sales_dashboard_hourly_sales_value) AS DOUBLE) / COUNT(DISTINCT mart_sales_dashboard_hourly_date) AS avg_sales_value
FROM sales_hourly GROUP BY 1, 2, 3
