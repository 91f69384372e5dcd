-- Ids missing on either side of the replica, or with differing shared columns.
SELECT id, status, changed_columns FROM (
  SELECT COALESCE(s.id, r.id) AS id,
    CASE WHEN r.id IS NULL THEN 'missing_in_replica' WHEN s.id IS NULL THEN 'missing_in_source'
         WHEN len(list_filter([CASE WHEN s.m_item_id_item IS DISTINCT FROM r.m_item_id_item THEN 'm_item_id_item' END, CASE WHEN s.m_user_id_user IS DISTINCT FROM r.m_user_id_user THEN 'm_user_id_user' END, CASE WHEN s.attribute_name IS DISTINCT FROM r.attribute_name THEN 'attribute_name' END, CASE WHEN s.attribute_value IS DISTINCT FROM r.attribute_value THEN 'attribute_value' END, CASE WHEN s.sort_order IS DISTINCT FROM r.sort_order THEN 'sort_order' END, CASE WHEN s.price_delta IS DISTINCT FROM r.price_delta THEN 'price_delta' END, CASE WHEN s.is_default IS DISTINCT FROM r.is_default THEN 'is_default' END, CASE WHEN s.image_hash IS DISTINCT FROM r.image_hash THEN 'image_hash' END, CASE WHEN s.created_at IS DISTINCT FROM r.created_at THEN 'created_at' END, CASE WHEN s.updated_at IS DISTINCT FROM r.updated_at THEN 'updated_at' END], lambda x: x IS NOT NULL)) > 0 THEN 'changed' END AS status,
    CASE WHEN s.id IS NOT NULL AND r.id IS NOT NULL THEN list_filter([CASE WHEN s.m_item_id_item IS DISTINCT FROM r.m_item_id_item THEN 'm_item_id_item' END, CASE WHEN s.m_user_id_user IS DISTINCT FROM r.m_user_id_user THEN 'm_user_id_user' END, CASE WHEN s.attribute_name IS DISTINCT FROM r.attribute_name THEN 'attribute_name' END, CASE WHEN s.attribute_value IS DISTINCT FROM r.attribute_value THEN 'attribute_value' END, CASE WHEN s.sort_order IS DISTINCT FROM r.sort_order THEN 'sort_order' END, CASE WHEN s.price_delta IS DISTINCT FROM r.price_delta THEN 'price_delta' END, CASE WHEN s.is_default IS DISTINCT FROM r.is_default THEN 'is_default' END, CASE WHEN s.image_hash IS DISTINCT FROM r.image_hash THEN 'image_hash' END, CASE WHEN s.created_at IS DISTINCT FROM r.created_at THEN 'created_at' END, CASE WHEN s.updated_at IS DISTINCT FROM r.updated_at THEN 'updated_at' END], lambda x: x IS NOT NULL) ELSE CAST([] AS VARCHAR[]) END AS changed_columns
  FROM m_item_attribute s FULL OUTER JOIN m_item_attribute_replica r ON s.id = r.id
) WHERE status IS NOT NULL
