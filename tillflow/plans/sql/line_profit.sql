-- uses: sales_fact
-- Sales dealt out over their lines in whole cents; the cents left over go to the lines that lost most by the cut.
WITH addons AS (
  SELECT transaction_detail_id_transaction_detail AS id_transaction_detail,
    sum(CAST(transaction_addon_detail_quantity AS DECIMAL(38,10)) * transaction_addon_detail_quantity_bahan * transaction_addon_detail_harga_modal) AS extra
  FROM transaction_addon_detail GROUP BY 1
), lines AS (
  SELECT raw_mart_sales_dashboard_id_transaction AS id_transaction, id_transaction_detail, m_user_id_user, m_cabang_id_cabang,
    raw_mart_sales_dashboard_date AS date, m_product_id_product,
    CAST(raw_mart_sales_dashboard_sales_value * 100 AS HUGEINT) AS value,
    CAST((raw_mart_sales_dashboard_mdr + raw_mart_sales_dashboard_commission) * 100 AS HUGEINT) AS fees,
    CAST(coalesce(transaction_detail_price_modal * transaction_detail_jumlah, 0) + coalesce(extra, 0) AS DECIMAL(38,8)) AS cost,
    CAST(greatest(coalesce(transaction_detail_total_price, 0), 0) * 100 AS HUGEINT) AS price
  FROM sales_fact LEFT JOIN transaction_detail ON transactions_id_transaction = raw_mart_sales_dashboard_id_transaction
  LEFT JOIN addons USING (id_transaction_detail) WHERE NOT raw_mart_sales_dashboard_is_refund
), weighed AS (
  SELECT *, CASE WHEN max(price) OVER s = 0 THEN 1 ELSE price END AS w FROM lines WINDOW s AS (PARTITION BY id_transaction)
), cut AS (
  SELECT *, abs(value) * w // sum(w) OVER s AS v, abs(value) * w % sum(w) OVER s AS v_lost, abs(fees) * w // sum(w) OVER s AS f,
    abs(fees) * w % sum(w) OVER s AS f_lost
  FROM weighed WINDOW s AS (PARTITION BY id_transaction)
), dealt AS (
  SELECT *, sign(value) * (v + CASE WHEN row_number() OVER (PARTITION BY id_transaction ORDER BY v_lost DESC, id_transaction_detail)
      <= abs(value) - sum(v) OVER (PARTITION BY id_transaction) THEN 1 ELSE 0 END) AS v_cents,
    sign(fees) * (f + CASE WHEN row_number() OVER (PARTITION BY id_transaction ORDER BY f_lost DESC, id_transaction_detail)
      <= abs(fees) - sum(f) OVER (PARTITION BY id_transaction) THEN 1 ELSE 0 END) AS f_cents
  FROM cut
), money AS (
  SELECT *, CAST(CAST(v_cents AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,8)) AS sales_value, CAST(CAST(f_cents AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,8)) AS fee FROM dealt
)
SELECT id_transaction, id_transaction_detail, m_user_id_user, m_cabang_id_cabang, date, m_product_id_product, sales_value, cost, fee,
  CAST(sales_value - cost - fee AS DECIMAL(38,8)) AS profit
FROM money
