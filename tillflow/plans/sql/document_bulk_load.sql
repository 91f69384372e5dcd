-- Changed documents of March 2024 (UTC), latest version per id, flat: UTC wall clock, epoch as NULL, tags joined.
WITH changed AS (
  SELECT * FROM item_documents
  WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' AND TIMESTAMPTZ '2024-04-01 00:00:00+00'
     OR updated_at BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' AND TIMESTAMPTZ '2024-04-01 00:00:00+00'
), latest AS (
  SELECT _id, arg_max(d, (updated_at IS NOT NULL, updated_at)) AS d FROM (SELECT _id, updated_at, changed AS d FROM changed) GROUP BY _id
), flat AS (
  SELECT _id AS id, d.merchant_id AS merchant_id, CASE WHEN d.name IN ('nan', '') THEN NULL ELSE d.name END AS name,
    d.has_active_status AS is_active,
    timezone('UTC', d.created_at) AS created_at, timezone('UTC', d.updated_at) AS updated_at, d.tags AS tags
  FROM latest
)
SELECT id, merchant_id, name, is_active,
  CASE WHEN created_at > TIMESTAMP '1970-01-01 00:00:00' THEN created_at END AS created_at,
  CASE WHEN updated_at > TIMESTAMP '1970-01-01 00:00:00' THEN updated_at END AS updated_at,
  array_to_string(list_filter(tags, lambda x: x IS NOT NULL), ', ') AS tags
FROM flat
