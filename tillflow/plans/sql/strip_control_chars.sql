-- NUL becomes a space, CR is removed.
SELECT id_transaction, replace(replace(transaction_catatan, chr(0), ' '), chr(13), '') AS note FROM pos_transaction
