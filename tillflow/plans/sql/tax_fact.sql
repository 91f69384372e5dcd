-- Tax fact: one row per valid, unrefunded, receipted, dated transaction; line terms count once per extension.
WITH h AS (
  SELECT * FROM pos_transaction
  WHERE status = '1' AND transaction_purpose IN ('5', '9') AND transaction_tgl > TIMESTAMP '1970-01-01 00:00:00'
    AND transaction_refund = 0 AND transaction_no_nota IS NOT NULL
), pairs AS (
  SELECT d.transactions_id_transaction AS id, e.id_transaction_detail_extend AS ext,
         d.transaction_detail_total_pajak_produk AS line_tax, d.transaction_detail_pajak_produk AS product_tax
  FROM transaction_detail d
  LEFT JOIN transaction_detail_extend e ON e.transaction_detail_id_transaction_detail = d.id_transaction_detail
), agg AS (
  SELECT id, COUNT(ext) AS n_ext, SUM(line_tax) AS line_tax, SUM(product_tax) AS product_tax FROM pairs GROUP BY id
), code AS (
  SELECT id_transaction,
         json_extract_string(CASE WHEN json_valid(transaction_type_detail) THEN transaction_type_detail END, '$.tax_base_type') AS raw
  FROM h
)
SELECT h.id_transaction AS raw_mart_tax_report_id_transaction, h.m_user_id_user, h.m_cabang_id_cabang,
  strftime(h.transaction_tgl, '%Y-%m-%d %H:%M:%S +07:00') AS raw_mart_tax_report_datetime,
  CAST(h.transaction_tgl AS DATE) AS raw_mart_tax_report_date,
  h.transaction_no_nota AS raw_mart_tax_report_no_nota,
  CAST(h.transaction_total AS DECIMAL(38,8)) AS raw_mart_tax_report_transaction_value,
  CAST(CASE WHEN regexp_full_match(code.raw, '[0-9]+(\.0+)?') AND TRY_CAST(TRY_CAST(code.raw AS DOUBLE) AS BIGINT) > 0
            THEN TRY_CAST(TRY_CAST(code.raw AS DOUBLE) AS BIGINT) ELSE 1 END AS BIGINT) AS raw_mart_tax_report_base_type,
  CAST(CASE WHEN COALESCE(agg.n_ext, 0) > 0 THEN agg.line_tax ELSE h.transaction_tax_nominal END AS DECIMAL(38,8)) AS raw_mart_tax_report_tax_value,
  CAST(COALESCE(agg.product_tax, 0) AS DECIMAL(38,8)) AS raw_mart_tax_report_tax_product
FROM h LEFT JOIN agg ON agg.id = h.id_transaction JOIN code ON code.id_transaction = h.id_transaction
