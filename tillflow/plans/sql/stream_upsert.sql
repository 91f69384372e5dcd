-- The replica after the whole stream: the upsert of every source row.
-- uses: load_upsert
SELECT * FROM load_upsert
