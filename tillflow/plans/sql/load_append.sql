-- Replica rows plus every batch row.
SELECT * FROM m_item_attribute_replica UNION ALL SELECT id, m_item_id_item, m_user_id_user, attribute_name, attribute_value, sort_order, price_delta, is_default, image_hash, created_at, updated_at, CAST(NULL AS TIMESTAMP) FROM m_item_attribute
