-- Documents with created_at or updated_at in the closed March 2024 UTC window.
SELECT * FROM item_documents
WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' AND TIMESTAMPTZ '2024-04-01 00:00:00+00'
   OR updated_at BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' AND TIMESTAMPTZ '2024-04-01 00:00:00+00'
