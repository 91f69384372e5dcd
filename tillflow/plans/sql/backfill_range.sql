-- Daily mart rows of March 2023.
-- uses: sales_daily
SELECT * FROM sales_daily WHERE mart_sales_dashboard_daily_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'
