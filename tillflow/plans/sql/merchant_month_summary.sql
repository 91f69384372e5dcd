-- Each merchant's month: net sales, refunds, transactions, fact rows, average ticket.
-- uses: sales_fact
SELECT m_user_id_user, year, month, sales_value, refund, transactions, fact_rows,
  CASE WHEN transactions <> 0 THEN CAST(sales_value AS DOUBLE) / transactions END AS avg_ticket
FROM (SELECT m_user_id_user, CAST(year(raw_mart_sales_dashboard_date) AS INTEGER) AS year, CAST(month(raw_mart_sales_dashboard_date) AS INTEGER) AS month,
        CAST(SUM(CASE WHEN NOT raw_mart_sales_dashboard_is_refund THEN raw_mart_sales_dashboard_sales_value ELSE 0 END) AS DECIMAL(38,8)) AS sales_value,
        CAST(SUM(CASE WHEN raw_mart_sales_dashboard_is_refund THEN raw_mart_sales_dashboard_refund ELSE 0 END) AS DECIMAL(38,8)) AS refund,
        CAST(SUM(raw_mart_sales_dashboard_count_transaction) AS BIGINT) AS transactions, COUNT(*) AS fact_rows
      FROM sales_fact GROUP BY 1, 2, 3)
