-- Tags joined with comma and space, NULL elements skipped.
SELECT _id, array_to_string(list_filter(tags, lambda x: x IS NOT NULL), ', ') AS tags_text FROM item_documents
