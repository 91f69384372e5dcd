-- Valid paid sales whose paid amount differs from the sum of their payment rows.
WITH per AS (
  SELECT transaction_id_transaction AS id, SUM(transaction_has_payment_method_value) AS v, COUNT(*) AS n
  FROM transaction_has_payment_method GROUP BY 1
)
SELECT *, paid - payments_value AS difference FROM (
  SELECT h.id_transaction, h.m_user_id_user, h.m_cabang_id_cabang, CAST(h.transaction_tgl AS DATE) AS sale_date,
    CAST(h.transaction_paid AS DECIMAL(38,2)) AS paid, CAST(COALESCE(per.v, 0) AS DECIMAL(38,2)) AS payments_value,
    COALESCE(per.n, 0) AS payment_rows
  FROM pos_transaction h LEFT JOIN per ON per.id = h.id_transaction
  WHERE h.status = '1' AND h.transaction_purpose IN ('5', '9') AND h.transaction_paid IS NOT NULL
) WHERE paid <> payments_value
