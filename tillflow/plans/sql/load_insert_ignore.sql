-- Replica rows plus batch rows with new ids.
SELECT * FROM m_item_attribute_replica
UNION ALL SELECT id, m_item_id_item, m_user_id_user, attribute_name, attribute_value, sort_order, price_delta, is_default, image_hash, created_at, updated_at, CAST(NULL AS TIMESTAMP) FROM m_item_attribute s
WHERE NOT EXISTS (SELECT 1 FROM m_item_attribute_replica r WHERE r.id = s.id)
