-- Monthly commission per employee, with that of refunded sales taken back.
WITH earning AS (
  SELECT id_transaction, m_user_id_user, transaction_tgl, coalesce(transaction_refund, 0) <> 0 AS refunded FROM pos_transaction
  WHERE status = '1' AND transaction_purpose IN ('5', '9') AND transaction_tgl_payment IS NOT NULL
    AND (transaction_pisah IS NULL OR transaction_pisah <> 1 OR transaction_no_payment <= 1)
)
SELECT m_user_id_user, m_employee_id_employee, CAST(year(transaction_tgl) AS INTEGER) AS year, CAST(month(transaction_tgl) AS INTEGER) AS month,
  count(DISTINCT id_transaction) AS sales,
  CAST(coalesce(sum(commission_total_nominal) FILTER (NOT refunded), 0) AS DECIMAL(38,8)) AS earned,
  CAST(coalesce(sum(commission_total_nominal) FILTER (refunded), 0) AS DECIMAL(38,8)) AS reversed,
  CAST(coalesce(sum(CASE WHEN refunded THEN -commission_total_nominal ELSE commission_total_nominal END), 0) AS DECIMAL(38,8)) AS payout
FROM earning JOIN transaction_commission ON transactions_id_transaction = id_transaction GROUP BY 1, 2, 3, 4
