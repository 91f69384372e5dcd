-- Daily mart rows of March 2024.
-- uses: sales_daily
SELECT * FROM sales_daily WHERE mart_sales_dashboard_daily_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
