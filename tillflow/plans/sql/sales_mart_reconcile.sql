-- Per date: fact, hourly and daily marts agree on sales value and transaction count.
-- uses: sales_fact, sales_hourly, sales_daily
WITH f AS (
  SELECT raw_mart_sales_dashboard_date AS date, COUNT(*) AS fact_rows,
         CAST(SUM(CASE WHEN NOT raw_mart_sales_dashboard_is_refund THEN raw_mart_sales_dashboard_sales_value ELSE 0 END) AS DECIMAL(38,8)) AS fact_sales_value,
         CAST(SUM(raw_mart_sales_dashboard_count_transaction) AS BIGINT) AS fact_transactions
  FROM sales_fact GROUP BY 1
), h AS (SELECT mart_sales_dashboard_hourly_date AS date, CAST(SUM(mart_sales_dashboard_hourly_sales_value) AS DECIMAL(38,8)) AS hourly_sales_value FROM sales_hourly GROUP BY 1),
d AS (SELECT mart_sales_dashboard_daily_date AS date, CAST(SUM(mart_sales_dashboard_daily_sales_value) AS DECIMAL(38,8)) AS daily_sales_value,
             CAST(SUM(mart_sales_dashboard_daily_transaction) AS BIGINT) AS daily_transactions FROM sales_daily GROUP BY 1)
SELECT f.date, fact_rows, fact_sales_value, hourly_sales_value, daily_sales_value, fact_transactions, daily_transactions,
  COALESCE(fact_sales_value = hourly_sales_value AND fact_sales_value = daily_sales_value
           AND fact_transactions = daily_transactions, false) AS consistent
FROM f LEFT JOIN h ON h.date = f.date LEFT JOIN d ON d.date = f.date
