-- Batch rows laid out like the replica, replicated_at NULL.
SELECT id, m_item_id_item, m_user_id_user, attribute_name, attribute_value, sort_order, price_delta, is_default, image_hash, created_at, updated_at, CAST(NULL AS TIMESTAMP) AS replicated_at FROM m_item_attribute
