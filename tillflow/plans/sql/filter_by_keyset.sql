-- Headers whose id is among the complimentary promo keys.
SELECT id_transaction, m_user_id_user, m_cabang_id_cabang, transaction_tgl FROM pos_transaction
WHERE id_transaction IN (SELECT transactions_id_transaction FROM transaction_has_promo WHERE m_category_promo_id_category_promo = 4)
