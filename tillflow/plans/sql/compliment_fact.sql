-- Complimentary sales: authorised sales with a category-4 promo, largest promo value.
WITH best AS (
  SELECT transactions_id_transaction AS id, MAX(transaction_promo_value) AS value
  FROM transaction_has_promo WHERE m_category_promo_id_category_promo = 4 GROUP BY 1
)
SELECT
  regexp_replace(md5(CAST(h.id_transaction AS VARCHAR)), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS raw_mart_compliment_no,
  h.id_transaction AS raw_mart_compliment_transaction_id, h.m_user_id_user, h.m_cabang_id_cabang,
  h.transaction_no_nota AS raw_mart_compliment_no_nota,
  h.transaction_tgl - INTERVAL 7 HOUR AS raw_mart_compliment_datetime,
  CAST(h.transaction_tgl AS DATE) AS raw_mart_compliment_date,
  h.transaction_id_kasir_bayar AS raw_mart_compliment_cashier_id,
  h.transaction_jumlah_pesanan AS raw_mart_compliment_product_qty,
  h.transaction_otoritas AS raw_mart_compliment_auth_id,
  best.value AS raw_mart_compliment_value,
  replace(h.transaction_catatan, chr(0), '') AS raw_mart_compliment_note
FROM pos_transaction h JOIN best ON best.id = h.id_transaction
WHERE h.status = '1' AND h.transaction_purpose = '5'
  AND h.transaction_otoritas IS NOT NULL AND h.transaction_id_kasir_bayar IS NOT NULL
