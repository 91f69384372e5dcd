-- Complimentary sales of the closed local window of 2023-10-01.
-- uses: compliment_fact
SELECT c.* FROM compliment_fact c JOIN pos_transaction h ON h.id_transaction = c.raw_mart_compliment_transaction_id
WHERE h.transaction_tgl BETWEEN TIMESTAMP '2023-10-01 00:00:00' AND TIMESTAMP '2023-10-02 00:00:00'
