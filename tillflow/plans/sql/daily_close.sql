-- Nightly close result: daily mart rows of 2023-10-01.
-- uses: sales_daily
SELECT * FROM sales_daily WHERE mart_sales_dashboard_daily_date = DATE '2023-10-01'
