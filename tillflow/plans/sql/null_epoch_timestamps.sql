-- Epoch placeholder times as NULL.
SELECT id, CASE WHEN created_at > TIMESTAMP '1970-01-01 00:00:00' THEN created_at END AS created_at,
  CASE WHEN updated_at > TIMESTAMP '1970-01-01 00:00:00' THEN updated_at END AS updated_at
FROM m_item_attribute
