-- Valid sales written after the daily run of their date started (next day 01:00 local).
SELECT id_transaction, m_user_id_user, m_cabang_id_cabang, CAST(transaction_tgl AS DATE) AS sale_date,
  updatedate AS arrived_at, CAST(date_diff('day', CAST(transaction_tgl AS DATE), CAST(updatedate AS DATE)) AS INTEGER) AS days_late
FROM pos_transaction
WHERE status = '1' AND transaction_purpose IN ('5', '9') AND transaction_tgl > TIMESTAMP '1970-01-01 00:00:00'
  AND updatedate > CAST(CAST(transaction_tgl AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 1 HOUR
