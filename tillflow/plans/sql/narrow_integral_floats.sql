-- Whole-valued sort orders as nullable 64-bit integers.
SELECT id, CAST(sort_order AS BIGINT) AS sort_order FROM m_item_attribute
