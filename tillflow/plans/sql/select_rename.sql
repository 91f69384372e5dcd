-- Rename map in map order; the unknown field colour is NULL.
SELECT _id AS item_doc_id, name AS item_name, has_active_status AS is_active, CAST(NULL AS VARCHAR) AS colour_name FROM item_documents
