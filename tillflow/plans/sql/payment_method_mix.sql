-- Monthly payments per merchant and method with the method's share of the amount.
WITH rows AS (
  SELECT h.m_user_id_user, CAST(year(h.transaction_tgl) AS INTEGER) AS year, CAST(month(h.transaction_tgl) AS INTEGER) AS month,
         p.payment_method_id_payment_method, p.transaction_has_payment_method_value AS v, p.transaction_has_payment_method_mdr AS mdr
  FROM transaction_has_payment_method p JOIN pos_transaction h ON h.id_transaction = p.transaction_id_transaction
  WHERE h.status = '1' AND h.transaction_purpose IN ('5', '9')
), mix AS (
  SELECT m_user_id_user, year, month, payment_method_id_payment_method, COUNT(*) AS payment_rows,
         CAST(SUM(v) AS DECIMAL(38,8)) AS value, CAST(COALESCE(SUM(mdr), 0) AS DECIMAL(38,8)) AS mdr
  FROM rows GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN SUM(value) OVER w <> 0 THEN CAST(value AS DOUBLE) / CAST(SUM(value) OVER w AS DOUBLE) END AS value_share
FROM mix WINDOW w AS (PARTITION BY m_user_id_user, year, month)
