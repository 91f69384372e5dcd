-- Merchants' lowest prices per dish against the median of all.
WITH offers AS (
  SELECT merchant_id, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS dish, unnest(variants).price AS price
  FROM (SELECT *, rank() OVER (PARTITION BY _id ORDER BY updated_at DESC NULLS LAST) AS age FROM item_documents)
  WHERE age = 1 AND has_active_status IS DISTINCT FROM false
), prices AS (
  SELECT merchant_id, dish, min(price) AS price FROM offers
  WHERE dish NOT IN ('', 'none', 'nan') AND price > 0 AND isfinite(price) GROUP BY 1, 2
)
SELECT merchant_id, dish, price, count(*) OVER (PARTITION BY dish) AS merchants, median(price) OVER (PARTITION BY dish) AS market_price,
  rank() OVER (PARTITION BY dish ORDER BY price) - 1 AS cheaper
FROM prices
