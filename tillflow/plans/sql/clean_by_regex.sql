-- Runs of CR, LF and tab in notes become one space.
SELECT id_transaction, regexp_replace(transaction_catatan, '[\r\n\t]+', ' ', 'g') AS note FROM pos_transaction
