-- Each merchant's five best-selling products by quantity.
SELECT m_user_id_user, CAST(rank AS INTEGER) AS rank, m_product_id_product, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY m_user_id_user ORDER BY quantity DESC, m_product_id_product) AS rank
  FROM (SELECT h.m_user_id_user, d.m_product_id_product, CAST(SUM(d.transaction_detail_jumlah) AS DECIMAL(38,8)) AS quantity
        FROM transaction_detail d JOIN pos_transaction h ON h.id_transaction = d.transactions_id_transaction
        WHERE h.status = '1' AND h.transaction_purpose IN ('5', '9') GROUP BY 1, 2)
) WHERE rank <= 5
