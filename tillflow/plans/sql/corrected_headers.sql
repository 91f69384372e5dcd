-- Transaction headers after their change feed: per header the well-formed change with the greatest log position holds.
WITH newest AS (
  SELECT * FROM transaction_changes
  WHERE op = 'delete' OR (op IN ('insert', 'update') AND m_user_id_user IS NOT NULL AND m_cabang_id_cabang IS NOT NULL
    AND status IS NOT NULL AND transaction_tgl IS NOT NULL AND transaction_total IS NOT NULL AND updatedate IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id_transaction ORDER BY log_position DESC, delivery_no DESC) = 1
)
SELECT * FROM pos_transaction WHERE id_transaction NOT IN (SELECT id_transaction FROM newest)
UNION ALL BY NAME
SELECT * EXCLUDE (delivery_no, log_position, op, arrived_at) FROM newest WHERE op <> 'delete'
