-- Casts by map: numeric truth for flags, exact whole amounts, 16-bit sort orders.
SELECT id, CASE WHEN is_default IS NULL THEN NULL ELSE is_default <> 0 END AS is_default,
  CAST(price_delta AS BIGINT) AS price_delta, CAST(sort_order AS SMALLINT) AS sort_order
FROM m_item_attribute
