-- Up to five companions of each product by lift; ratios are compared as whole fractions.
WITH baskets AS (
  SELECT DISTINCT id_transaction AS sale, m_product_id_product AS product
  FROM pos_transaction JOIN transaction_detail ON transactions_id_transaction = id_transaction
  WHERE status = '1' AND transaction_purpose IN ('5', '9') AND coalesce(transaction_refund, 0) = 0
), n AS (SELECT count(DISTINCT sale) AS n FROM baskets
), sold AS (SELECT product, count(*) AS sales FROM baskets GROUP BY 1
), pairs AS (
  SELECT a.product, b.product AS companion, count(*) AS together FROM baskets a JOIN baskets b ON a.sale = b.sale AND a.product <> b.product
  GROUP BY 1, 2 HAVING count(*) >= 3
), candidates AS (
  SELECT p.*, s.sales, c.sales AS companion_sales, n, together // gcd(together, c.sales) AS up, c.sales // gcd(together, c.sales) AS down
  FROM pairs p JOIN sold s USING (product) JOIN sold c ON c.product = companion CROSS JOIN n
  WHERE together::HUGEINT * n > s.sales::HUGEINT * c.sales
), better AS (
  SELECT a.product, a.companion, count(b.companion) + 1 AS rank, any_value(a.together) AS together, any_value(a.sales) AS sales,
    any_value(a.companion_sales) AS companion_sales, any_value(a.n) AS n
  FROM candidates a LEFT JOIN candidates b ON a.product = b.product AND (
    b.up::HUGEINT * a.down > a.up::HUGEINT * b.down OR (b.up::HUGEINT * a.down = a.up::HUGEINT * b.down AND
      (b.together > a.together OR (b.together = a.together AND b.companion < a.companion))))
  GROUP BY 1, 2
)
SELECT product AS product_id, CAST(rank AS INTEGER) AS rank, companion AS companion_id, together,
  together / sales AS confidence, (together * n) / (sales * companion_sales) AS lift
FROM better WHERE rank <= 5
