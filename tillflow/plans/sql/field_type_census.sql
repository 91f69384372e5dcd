-- Per top-level field of the dump lines that are one JSON object: documents holding each JSON type.
WITH objects AS (
  SELECT CAST(body AS JSON) AS j FROM item_dump WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body ELSE '[]' END) = 'OBJECT'
), entries AS (
  SELECT e.key AS field, json_type(e.value) AS t FROM objects, json_each(objects.j) AS e
)
SELECT field,
  CASE t WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
  COUNT(*) AS docs
FROM entries GROUP BY 1, 2
