-- Defaults for missing attribute values and flags.
SELECT id, CASE WHEN attribute_value IS NULL OR attribute_value IN ('', 'nan') THEN '-' ELSE attribute_value END AS attribute_value,
  COALESCE(is_default, 0) AS is_default
FROM m_item_attribute
