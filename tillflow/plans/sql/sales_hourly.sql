-- Hourly sales mart: refund-aware measures per outlet, order type, date and local hour.
-- uses: sales_fact
SELECT m_user_id_user, m_cabang_id_cabang,
  raw_mart_sales_dashboard_order_type AS mart_sales_dashboard_hourly_order_type,
  CAST(substr(raw_mart_sales_dashboard_datetime, 12, 2) AS INTEGER) AS mart_sales_dashboard_hourly_hour,
  raw_mart_sales_dashboard_date AS mart_sales_dashboard_hourly_date,

  CAST(SUM(CASE WHEN NOT raw_mart_sales_dashboard_is_refund THEN raw_mart_sales_dashboard_sales_value ELSE 0 END) AS DECIMAL(38,8)) AS mart_sales_dashboard_hourly_sales_value,
  CAST(SUM(CASE WHEN NOT raw_mart_sales_dashboard_is_refund THEN raw_mart_sales_dashboard_payment_value ELSE 0 END) AS DECIMAL(38,8)) AS mart_sales_dashboard_hourly_payment_value,
  CAST(SUM(CASE WHEN raw_mart_sales_dashboard_is_refund
      THEN raw_mart_sales_dashboard_sales_value + (raw_mart_sales_dashboard_mdr + raw_mart_sales_dashboard_hpp_product + raw_mart_sales_dashboard_hpp_addon + raw_mart_sales_dashboard_commission)
      ELSE raw_mart_sales_dashboard_sales_value - (raw_mart_sales_dashboard_mdr + raw_mart_sales_dashboard_hpp_product + raw_mart_sales_dashboard_hpp_addon + raw_mart_sales_dashboard_commission) END) AS DECIMAL(38,8)) AS mart_sales_dashboard_hourly_gross_value,
  CAST(SUM(CASE WHEN NOT raw_mart_sales_dashboard_is_refund THEN raw_mart_sales_dashboard_gross_sales ELSE 0 END) AS DECIMAL(38,8)) AS mart_sales_dashboard_hourly_gross_sales,
  CAST(SUM(CASE WHEN NOT raw_mart_sales_dashboard_is_refund THEN raw_mart_sales_dashboard_product ELSE 0 END) AS DECIMAL(38,8)) AS mart_sales_dashboard_hourly_product_qty,
  CAST(SUM(raw_mart_sales_dashboard_count_transaction) AS BIGINT) AS mart_sales_dashboard_hourly_transaction,
  CAST(SUM(CASE WHEN raw_mart_sales_dashboard_is_refund THEN raw_mart_sales_dashboard_refund ELSE 0 END) AS DECIMAL(38,8)) AS mart_sales_dashboard_hourly_refund,
  CAST(SUM(CASE WHEN raw_mart_sales_dashboard_is_refund THEN -raw_mart_sales_dashboard_commission ELSE raw_mart_sales_dashboard_commission END) AS DECIMAL(38,8)) AS mart_sales_dashboard_hourly_commission
FROM sales_fact GROUP BY 1, 2, 3, 4, 5
