-- Sales fact, one row per valid transaction; children summed separately before joining.
WITH h AS (
  SELECT * FROM pos_transaction
  WHERE status = '1' AND transaction_purpose IN ('5', '9')
), lines AS (
  SELECT transactions_id_transaction AS id,
         SUM(transaction_detail_jumlah) AS product,
         SUM(transaction_detail_total_price) AS gross_sales,
         SUM(transaction_detail_price_modal * transaction_detail_jumlah) AS hpp_product
  FROM transaction_detail GROUP BY 1
), addons AS (
  SELECT d.transactions_id_transaction AS id,
         SUM(CAST(a.transaction_addon_detail_quantity AS DECIMAL(38,10))
             * a.transaction_addon_detail_quantity_bahan * a.transaction_addon_detail_harga_modal) AS hpp_addon
  FROM transaction_addon_detail a
  JOIN transaction_detail d ON d.id_transaction_detail = a.transaction_detail_id_transaction_detail
  GROUP BY 1
), comm AS (
  SELECT transactions_id_transaction AS id, SUM(commission_total_nominal) AS commission
  FROM transaction_commission GROUP BY 1
), pay AS (
  SELECT p.transaction_id_transaction AS id,
         SUM(p.transaction_has_payment_method_mdr) AS mdr,
         BOOL_OR(p.payment_method_id_payment_method = 1) AS has_cash,
         SUM(p.transaction_has_payment_method_value - h.transaction_kembalian) AS cash_value,
         SUM(p.transaction_has_payment_method_value) AS value
  FROM transaction_has_payment_method p JOIN h ON h.id_transaction = p.transaction_id_transaction
  GROUP BY 1
)
SELECT
  h.id_transaction AS raw_mart_sales_dashboard_id_transaction,
  h.m_user_id_user,
  h.m_cabang_id_cabang,
  COALESCE(h.transaction_refund, 0) <> 0 AS raw_mart_sales_dashboard_is_refund,
  strftime(h.transaction_tgl, '%Y-%m-%d %H:%M:%S +07:00') AS raw_mart_sales_dashboard_datetime,
  CAST(h.transaction_tgl AS DATE) AS raw_mart_sales_dashboard_date,
  CAST(h.transaction_total AS DECIMAL(38,8)) AS raw_mart_sales_dashboard_sales_value,
  CAST(COALESCE(CASE WHEN pay.has_cash THEN pay.cash_value ELSE pay.value END, 0) AS DECIMAL(38,8))
    AS raw_mart_sales_dashboard_payment_value,
  CAST(COALESCE(lines.gross_sales, 0) AS DECIMAL(38,8)) AS raw_mart_sales_dashboard_gross_sales,
  CAST(COALESCE(h.transaction_refund, 0) AS DECIMAL(38,8)) AS raw_mart_sales_dashboard_refund,
  CAST(COALESCE(h.transaction_type, 99) AS INTEGER) AS raw_mart_sales_dashboard_order_type,
  CAST(COALESCE(lines.product, 0) AS DECIMAL(38,8)) AS raw_mart_sales_dashboard_product,
  CAST(COALESCE(lines.hpp_product, 0) AS DECIMAL(38,8)) AS raw_mart_sales_dashboard_hpp_product,
  CAST(COALESCE(addons.hpp_addon, 0) AS DECIMAL(38,8)) AS raw_mart_sales_dashboard_hpp_addon,
  CAST(COALESCE(pay.mdr, 0) AS DECIMAL(38,8)) AS raw_mart_sales_dashboard_mdr,
  CAST(CASE WHEN h.transaction_tgl_payment IS NOT NULL
             AND ((h.transaction_pisah = 1 AND h.transaction_no_payment <= 1)
                  OR h.transaction_pisah <> 1 OR h.transaction_pisah IS NULL)
            THEN COALESCE(comm.commission, 0) ELSE 0 END AS DECIMAL(38,8)) AS raw_mart_sales_dashboard_commission,
  CAST(CASE WHEN (COALESCE(h.transaction_pisah, 0) = 1 AND COALESCE(length(h.transaction_no_nota_parent), 0) > 0)
              OR COALESCE(h.transaction_refund > 0, false)
              OR COALESCE(length(h.transaction_refund_reason), 0) > 0
            THEN 0 ELSE 1 END AS INTEGER) AS raw_mart_sales_dashboard_count_transaction
FROM h
LEFT JOIN lines ON lines.id = h.id_transaction
LEFT JOIN addons ON addons.id = h.id_transaction
LEFT JOIN comm ON comm.id = h.id_transaction
LEFT JOIN pay ON pay.id = h.id_transaction
