-- Cashiers' reversed sales per month against their merchant's share; the threshold is compared in whole numbers.
WITH rows AS (
  SELECT m_user_id_user, transaction_id_kasir_bayar AS cashier_id, CAST(year(transaction_tgl) AS INTEGER) AS year,
    CAST(month(transaction_tgl) AS INTEGER) AS month, status <> '1' AS void, status = '1' AND coalesce(transaction_refund, 0) <> 0 AS refund
  FROM pos_transaction
  WHERE transaction_purpose IN ('5', '9') AND transaction_tgl > TIMESTAMP '1970-01-01 00:00:00' AND transaction_id_kasir_bayar IS NOT NULL
), cashiers AS (
  SELECT m_user_id_user, cashier_id, year, month, count(*) AS n, count(*) FILTER (void) AS voids, count(*) FILTER (refund) AS refunds
  FROM rows GROUP BY 1, 2, 3, 4
), all_of AS (
  SELECT *, sum(n) OVER w AS t, sum(voids + refunds) OVER w AS r FROM cashiers WINDOW w AS (PARTITION BY m_user_id_user, year, month)
)
SELECT m_user_id_user, cashier_id, year, month, n AS sales, voids, refunds,
  CASE WHEN r > 0 AND r < t THEN (voids + refunds - n * (r / t)) / sqrt(n * (r / t) * (1 - r / t)) END AS score,
  voids + refunds >= 3 AND (voids + refunds) * t > n * r
    AND ((voids + refunds) * t - n * r) * ((voids + refunds) * t - n * r) > 9 * n * r * (t - r) AS flagged
FROM all_of
