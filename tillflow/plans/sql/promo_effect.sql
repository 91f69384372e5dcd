-- Each promoted sale against the mean of plain sales of its outlet and month.
WITH sales AS (
  SELECT id_transaction, m_user_id_user, m_cabang_id_cabang, date_trunc('month', transaction_tgl) AS month, transaction_total
  FROM pos_transaction WHERE status = '1' AND transaction_purpose IN ('5', '9') AND coalesce(transaction_refund, 0) = 0
), plain AS (
  SELECT m_user_id_user, m_cabang_id_cabang, month, avg(transaction_total) AS mean FROM sales
  WHERE id_transaction NOT IN (SELECT transactions_id_transaction FROM transaction_has_promo) GROUP BY 1, 2, 3
), used AS (
  SELECT transactions_id_transaction AS id_transaction, m_category_promo_id_category_promo AS category, sum(transaction_promo_value) AS discount
  FROM transaction_has_promo GROUP BY 1, 2
)
SELECT m_user_id_user, category, count(*) AS promo_sales, CAST(sum(discount) AS DECIMAL(38,8)) AS discount, count(mean) AS compared_sales,
  avg(transaction_total) FILTER (mean IS NOT NULL) AS avg_ticket, avg(mean) AS expected_ticket,
  avg(transaction_total) FILTER (mean IS NOT NULL) - avg(mean) AS uplift
FROM sales JOIN used USING (id_transaction) LEFT JOIN plain USING (m_user_id_user, m_cabang_id_cabang, month) GROUP BY 1, 2
