-- Cashiers' shifts: a new one begins more than four hours after the last paid sale.
WITH cash AS (
  SELECT transaction_id_transaction AS id_transaction, sum(transaction_has_payment_method_value) AS value
  FROM transaction_has_payment_method WHERE payment_method_id_payment_method = 1 GROUP BY 1
), paid AS (
  SELECT *, lag(transaction_tgl_payment) OVER w AS previous
  FROM pos_transaction LEFT JOIN cash USING (id_transaction)
  WHERE status = '1' AND transaction_purpose IN ('5', '9') AND transaction_tgl_payment IS NOT NULL AND transaction_id_kasir_bayar IS NOT NULL
  WINDOW w AS (PARTITION BY m_user_id_user, m_cabang_id_cabang, transaction_id_kasir_bayar ORDER BY transaction_tgl_payment, id_transaction)
), numbered AS (
  SELECT *, count(*) FILTER (previous IS NULL OR transaction_tgl_payment - previous > INTERVAL 4 HOURS) OVER (
    PARTITION BY m_user_id_user, m_cabang_id_cabang, transaction_id_kasir_bayar ORDER BY transaction_tgl_payment, id_transaction) AS shift
  FROM paid
)
SELECT m_user_id_user, m_cabang_id_cabang, transaction_id_kasir_bayar AS cashier_id, min(transaction_tgl_payment) AS shift_start,
  max(transaction_tgl_payment) AS shift_end, count(*) AS sales,
  CAST(coalesce(sum(transaction_total) FILTER (coalesce(transaction_refund, 0) = 0), 0) AS DECIMAL(38,8)) AS sales_value,
  CAST(coalesce(sum(value - coalesce(transaction_kembalian, 0) - coalesce(transaction_refund, 0)), 0) AS DECIMAL(38,8)) AS cash
FROM numbered GROUP BY 1, 2, 3, shift
