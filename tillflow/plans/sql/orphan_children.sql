-- Child rows whose header or line is missing, per table and parent id.
SELECT 'transaction_detail' AS child_table, transactions_id_transaction AS parent_id, COUNT(*) AS rows FROM transaction_detail c
WHERE NOT EXISTS (SELECT 1 FROM pos_transaction x WHERE x.id_transaction = c.transactions_id_transaction) GROUP BY 1, 2
UNION ALL
SELECT 'transaction_commission' AS child_table, transactions_id_transaction AS parent_id, COUNT(*) AS rows FROM transaction_commission c
WHERE NOT EXISTS (SELECT 1 FROM pos_transaction x WHERE x.id_transaction = c.transactions_id_transaction) GROUP BY 1, 2
UNION ALL
SELECT 'transaction_has_payment_method' AS child_table, transaction_id_transaction AS parent_id, COUNT(*) AS rows FROM transaction_has_payment_method c
WHERE NOT EXISTS (SELECT 1 FROM pos_transaction x WHERE x.id_transaction = c.transaction_id_transaction) GROUP BY 1, 2
UNION ALL
SELECT 'transaction_has_promo' AS child_table, transactions_id_transaction AS parent_id, COUNT(*) AS rows FROM transaction_has_promo c
WHERE NOT EXISTS (SELECT 1 FROM pos_transaction x WHERE x.id_transaction = c.transactions_id_transaction) GROUP BY 1, 2
UNION ALL
SELECT 'transaction_addon_detail' AS child_table, transaction_detail_id_transaction_detail AS parent_id, COUNT(*) AS rows FROM transaction_addon_detail c
WHERE NOT EXISTS (SELECT 1 FROM transaction_detail x WHERE x.id_transaction_detail = c.transaction_detail_id_transaction_detail) GROUP BY 1, 2
UNION ALL
SELECT 'transaction_detail_extend' AS child_table, transaction_detail_id_transaction_detail AS parent_id, COUNT(*) AS rows FROM transaction_detail_extend c
WHERE NOT EXISTS (SELECT 1 FROM transaction_detail x WHERE x.id_transaction_detail = c.transaction_detail_id_transaction_detail) GROUP BY 1, 2
