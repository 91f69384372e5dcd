-- Tax fact rows of the closed local window of 2023-10-01.
-- uses: tax_fact
SELECT f.* FROM tax_fact f JOIN pos_transaction h ON h.id_transaction = f.raw_mart_tax_report_id_transaction
WHERE h.transaction_tgl BETWEEN TIMESTAMP '2023-10-01 00:00:00' AND TIMESTAMP '2023-10-02 00:00:00'
