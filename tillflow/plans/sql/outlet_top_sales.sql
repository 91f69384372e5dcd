-- Ten outlets with the highest net sales per calendar month.
-- uses: sales_daily
SELECT year, month, CAST(rank AS INTEGER) AS rank, m_user_id_user, m_cabang_id_cabang, sales_value FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY sales_value DESC, m_cabang_id_cabang, m_user_id_user) AS rank
  FROM (SELECT CAST(year(mart_sales_dashboard_daily_date) AS INTEGER) AS year, CAST(month(mart_sales_dashboard_daily_date) AS INTEGER) AS month,
               m_user_id_user, m_cabang_id_cabang, CAST(SUM(mart_sales_dashboard_daily_sales_value) AS DECIMAL(38,8)) AS sales_value
        FROM sales_daily GROUP BY 1, 2, 3, 4)
) WHERE rank <= 10
