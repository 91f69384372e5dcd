-- Daily mart rows of dates with a successful sales fact load.
-- uses: sales_daily
SELECT * FROM sales_daily
WHERE mart_sales_dashboard_daily_date IN (SELECT run_date FROM load_history WHERE task_id = 'sales_fact' AND state = 'success')
