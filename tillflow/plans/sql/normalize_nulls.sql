-- Placeholder texts and NaN numbers as NULL.
SELECT id, CASE WHEN attribute_value IN ('None', 'nan', 'NaT', '') THEN NULL ELSE attribute_value END AS attribute_value,
  CASE WHEN isnan(sort_order) THEN NULL ELSE sort_order END AS sort_order
FROM m_item_attribute
