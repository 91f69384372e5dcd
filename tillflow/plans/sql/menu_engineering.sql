-- Each merchant's products by popularity and margin; both thresholds are compared as whole numbers.
WITH lines AS (
  SELECT d.*, m_user_id_user FROM pos_transaction JOIN transaction_detail d ON transactions_id_transaction = id_transaction
  WHERE status = '1' AND transaction_purpose IN ('5', '9') AND coalesce(transaction_refund, 0) = 0
), addons AS (
  SELECT transaction_detail_id_transaction_detail AS id_transaction_detail,
    sum(CAST(transaction_addon_detail_quantity AS DECIMAL(38,10)) * transaction_addon_detail_quantity_bahan * transaction_addon_detail_harga_modal) AS cost
  FROM transaction_addon_detail GROUP BY 1
), products AS (
  SELECT m_user_id_user, m_product_id_product, CAST(sum(transaction_detail_jumlah) AS DECIMAL(38,8)) AS quantity,
    CAST(sum(transaction_detail_total_price) AS DECIMAL(38,8)) AS gross_sales,
    CAST(coalesce(sum(transaction_detail_price_modal * transaction_detail_jumlah), 0) + coalesce(sum(cost), 0) AS DECIMAL(38,8)) AS cost
  FROM lines LEFT JOIN addons USING (id_transaction_detail) GROUP BY 1, 2
), measured AS (
  SELECT *, CAST(gross_sales - cost AS DECIMAL(38,8)) AS margin, CAST(quantity * 1000 AS HUGEINT) AS q, CAST((gross_sales - cost) * 100000000 AS HUGEINT) AS m
  FROM products
), totals AS (SELECT m_user_id_user, count(*) AS n, sum(q) AS total_q, sum(m) AS total_m FROM measured GROUP BY 1)
SELECT m_user_id_user, m_product_id_product, quantity, gross_sales, cost, margin,
  CASE WHEN 10 * q * n >= 7 * total_q THEN CASE WHEN m * total_q >= total_m * q THEN 'star' ELSE 'plowhorse' END
    WHEN m * total_q >= total_m * q THEN 'puzzle' ELSE 'dog' END AS class
FROM measured JOIN totals USING (m_user_id_user)
