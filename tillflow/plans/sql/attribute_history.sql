-- Versions of item attributes: the replica's, closed where the source changed or deleted them, and the source's new ones.
WITH source AS (SELECT * FROM m_item_attribute),
same AS (
  SELECT id FROM (SELECT * FROM source INTERSECT SELECT * EXCLUDE (replicated_at) FROM m_item_attribute_replica)
)
SELECT * EXCLUDE (replicated_at), replicated_at AS valid_from,
  CASE WHEN id IN (SELECT id FROM same) THEN NULL ELSE TIMESTAMP '2024-07-01 00:00:00' END AS valid_to,
  id IN (SELECT id FROM same) AS is_current
FROM m_item_attribute_replica
UNION ALL
SELECT *, TIMESTAMP '2024-07-01 00:00:00', NULL, true FROM source WHERE id NOT IN (SELECT id FROM same)
