-- Monthly quantity, gross sales, lines and transactions per product over valid sales.
SELECT d.m_product_id_product, CAST(year(h.transaction_tgl) AS INTEGER) AS year, CAST(month(h.transaction_tgl) AS INTEGER) AS month,
  CAST(SUM(d.transaction_detail_jumlah) AS DECIMAL(38,8)) AS quantity,
  CAST(SUM(d.transaction_detail_total_price) AS DECIMAL(38,8)) AS gross_sales,
  COUNT(*) AS lines, COUNT(DISTINCT d.transactions_id_transaction) AS transactions
FROM transaction_detail d JOIN pos_transaction h ON h.id_transaction = d.transactions_id_transaction
WHERE h.status = '1' AND h.transaction_purpose IN ('5', '9') GROUP BY 1, 2, 3
