-- Replica upserted by id: batch columns win, replicated_at kept.
SELECT * FROM m_item_attribute_replica r WHERE NOT EXISTS (SELECT 1 FROM m_item_attribute s WHERE s.id = r.id)
UNION ALL SELECT s.id, s.m_item_id_item, s.m_user_id_user, s.attribute_name, s.attribute_value, s.sort_order, s.price_delta, s.is_default, s.image_hash, s.created_at, s.updated_at, r.replicated_at FROM m_item_attribute s LEFT JOIN m_item_attribute_replica r ON r.id = s.id
