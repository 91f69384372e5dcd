-- The cleansed item-attribute copy.
SELECT id, m_item_id_item, m_user_id_user, CASE WHEN regexp_replace(attribute_name, '[\r\n\t]+', ' ', 'g') IN ('None', 'nan', 'NaT', '') THEN NULL ELSE replace(regexp_replace(attribute_name, '[\r\n\t]+', ' ', 'g'), chr(0), ' ') END AS attribute_name,
  COALESCE(CASE WHEN regexp_replace(attribute_value, '[\r\n\t]+', ' ', 'g') IN ('None', 'nan', 'NaT', '') THEN NULL ELSE replace(regexp_replace(attribute_value, '[\r\n\t]+', ' ', 'g'), chr(0), ' ') END, '-') AS attribute_value, CAST(sort_order AS BIGINT) AS sort_order, price_delta,
  CASE WHEN is_default IS NULL THEN NULL ELSE is_default <> 0 END AS is_default, created_at, updated_at
FROM m_item_attribute
