-- Replica after every daily run of 2023-01-01 to 2024-06-30.
WITH b AS (SELECT s.id, s.m_item_id_item, s.m_user_id_user, replace(s.attribute_name, chr(0), '') AS attribute_name, replace(s.attribute_value, chr(0), '') AS attribute_value, s.sort_order, s.price_delta, s.is_default, s.image_hash, s.created_at, s.updated_at FROM m_item_attribute s WHERE s.created_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-07-01 00:00:00')
SELECT * FROM m_item_attribute_replica r WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.id = r.id)
UNION ALL SELECT b.*, r.replicated_at FROM b LEFT JOIN m_item_attribute_replica r ON r.id = b.id
