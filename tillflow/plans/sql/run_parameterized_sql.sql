-- January 2024 takings per merchant over valid headers.
SELECT m_user_id_user, COUNT(*) AS transactions, SUM(transaction_total) AS total
FROM pos_transaction
WHERE status = '1' AND transaction_tgl >= TIMESTAMP '2024-01-01 00:00:00' AND transaction_tgl < TIMESTAMP '2024-02-01 00:00:00'
GROUP BY m_user_id_user
