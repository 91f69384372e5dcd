-- Integer tax base code of every header; 1 unless a whole number above 0.
SELECT id_transaction,
  CAST(CASE WHEN regexp_full_match(raw, '[0-9]+(\.0+)?') AND TRY_CAST(TRY_CAST(raw AS DOUBLE) AS BIGINT) > 0
            THEN TRY_CAST(TRY_CAST(raw AS DOUBLE) AS BIGINT) ELSE 1 END AS BIGINT) AS base_type
FROM (SELECT id_transaction,
             json_extract_string(CASE WHEN json_valid(transaction_type_detail) THEN transaction_type_detail END, '$.tax_base_type') AS raw
      FROM pos_transaction)
