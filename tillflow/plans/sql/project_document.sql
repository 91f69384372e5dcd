-- Projection {name: 1, tags: 1}; _id kept.
SELECT _id, name, tags FROM item_documents
