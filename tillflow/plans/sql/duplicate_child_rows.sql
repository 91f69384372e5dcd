-- Identical repeated child rows per table and transaction (NULL equals NULL).
SELECT 'transaction_commission' AS child_table, transactions_id_transaction AS transaction_id, COUNT(*) AS groups, CAST(SUM(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT transactions_id_transaction, m_employee_id_employee, commission_total_nominal, COUNT(*) AS n FROM transaction_commission GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY 1, 2
UNION ALL
SELECT 'transaction_has_payment_method' AS child_table, transaction_id_transaction AS transaction_id, COUNT(*) AS groups, CAST(SUM(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT transaction_id_transaction, payment_method_id_payment_method, transaction_has_payment_method_value, transaction_has_payment_method_mdr, COUNT(*) AS n FROM transaction_has_payment_method GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY 1, 2
UNION ALL
SELECT 'transaction_has_promo' AS child_table, transactions_id_transaction AS transaction_id, COUNT(*) AS groups, CAST(SUM(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT transactions_id_transaction, m_category_promo_id_category_promo, transaction_promo_value, COUNT(*) AS n FROM transaction_has_promo GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY 1, 2
