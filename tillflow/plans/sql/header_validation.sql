-- Headers breaking source rules, with the broken rule names in rule order.
SELECT id_transaction, reasons FROM (
  SELECT id_transaction, list_filter([
    CASE WHEN transaction_tgl <= TIMESTAMP '1970-01-01 00:00:00' THEN 'epoch_time' END,
    CASE WHEN NOT (transaction_type_detail IS NULL OR trim(transaction_type_detail) = ''
                   OR json_type(CASE WHEN json_valid(transaction_type_detail) THEN transaction_type_detail ELSE '[]' END) = 'OBJECT') THEN 'bad_type_detail' END,
    CASE WHEN transaction_refund IS NULL THEN 'null_refund' END,
    CASE WHEN transaction_no_nota IS NULL THEN 'null_receipt' END,
    CASE WHEN transaction_tgl_payment < transaction_tgl THEN 'paid_before_sale' END], lambda x: x IS NOT NULL) AS reasons
  FROM pos_transaction
) WHERE len(reasons) > 0
