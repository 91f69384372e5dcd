-- Values converted for text export.
SELECT id, CAST(price_delta AS DOUBLE) AS price_delta, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
  strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at, base64(image_hash) AS image_hash, attribute_value
FROM m_item_attribute
