"""Explicit schemas of the point-of-sale source tables.

Money is ``decimal(18,2)`` and quantities ``decimal(12,3)``.  Local wall-clock
times (UTC+7) are ``timestamp_ntz``; document times are instants.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(12, 3)
MEASURE = T.DecimalType(38, 8)
NTZ = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POS_TRANSACTION = _schema(
    ("id_transaction", T.LongType()),
    ("m_user_id_user", T.LongType()),
    ("m_cabang_id_cabang", T.LongType()),
    ("transaction_tgl", NTZ),
    ("transaction_tgl_payment", NTZ),
    ("status", T.StringType()),
    ("transaction_purpose", T.StringType()),
    ("transaction_type", T.IntegerType()),
    ("transaction_total", MONEY),
    ("transaction_paid", MONEY),
    ("transaction_kembalian", MONEY),
    ("transaction_refund", MONEY),
    ("transaction_refund_reason", T.StringType()),
    ("transaction_pisah", T.IntegerType()),
    ("transaction_no_payment", T.IntegerType()),
    ("transaction_no_nota", T.StringType()),
    ("transaction_no_nota_parent", T.StringType()),
    ("transaction_type_detail", T.StringType()),
    ("transaction_tax_nominal", MONEY),
    ("transaction_id_kasir_bayar", T.LongType()),
    ("transaction_otoritas", T.LongType()),
    ("transaction_jumlah_pesanan", T.IntegerType()),
    ("transaction_catatan", T.StringType()),
    ("updatedate", NTZ),
)

#: The change feed of the headers: what happened to a header, and its columns afterwards.
TRANSACTION_CHANGES = T.StructType(_schema(
    ("delivery_no", T.LongType()),
    ("log_position", T.LongType()),
    ("op", T.StringType()),
    ("arrived_at", NTZ),
).fields + POS_TRANSACTION.fields)

TRANSACTION_DETAIL = _schema(
    ("id_transaction_detail", T.LongType()),
    ("transactions_id_transaction", T.LongType()),
    ("m_product_id_product", T.LongType()),
    ("transaction_detail_jumlah", QTY),
    ("transaction_detail_price_modal", MONEY),
    ("transaction_detail_total_price", MONEY),
    ("transaction_detail_pajak_produk", MONEY),
    ("transaction_detail_total_pajak_produk", MONEY),
)

TRANSACTION_ADDON_DETAIL = _schema(
    ("id_transaction_addon_detail", T.LongType()),
    ("transaction_detail_id_transaction_detail", T.LongType()),
    ("transaction_addon_detail_quantity", QTY),
    ("transaction_addon_detail_quantity_bahan", QTY),
    ("transaction_addon_detail_harga_modal", MONEY),
)

TRANSACTION_DETAIL_EXTEND = _schema(
    ("id_transaction_detail_extend", T.LongType()),
    ("transaction_detail_id_transaction_detail", T.LongType()),
    ("extend_tax_name", T.StringType()),
)

TRANSACTION_COMMISSION = _schema(
    ("transactions_id_transaction", T.LongType()),
    ("m_employee_id_employee", T.LongType()),
    ("commission_total_nominal", MONEY),
)

TRANSACTION_HAS_PAYMENT_METHOD = _schema(
    ("transaction_id_transaction", T.LongType()),
    ("payment_method_id_payment_method", T.IntegerType()),
    ("transaction_has_payment_method_value", MONEY),
    ("transaction_has_payment_method_mdr", MONEY),
)

TRANSACTION_HAS_PROMO = _schema(
    ("transactions_id_transaction", T.LongType()),
    ("m_category_promo_id_category_promo", T.IntegerType()),
    ("transaction_promo_value", MONEY),
)

M_ITEM_ATTRIBUTE = _schema(
    ("id", T.LongType()),
    ("m_item_id_item", T.LongType()),
    ("m_user_id_user", T.LongType()),
    ("attribute_name", T.StringType()),
    ("attribute_value", T.StringType()),
    ("sort_order", T.DoubleType()),
    ("price_delta", MONEY),
    ("is_default", T.IntegerType()),
    ("image_hash", T.BinaryType()),
    ("created_at", NTZ),
    ("updated_at", NTZ),
)

M_ITEM_ATTRIBUTE_REPLICA = T.StructType(M_ITEM_ATTRIBUTE.fields + [T.StructField("replicated_at", NTZ, True)])

VARIANT = T.StructType([T.StructField("sku", T.StringType(), True), T.StructField("price", T.DoubleType(), True)])
META = T.StructType([T.StructField("k", T.IntegerType(), True), T.StructField("note", T.StringType(), True)])

ITEM_DOCUMENTS = _schema(
    ("_id", T.StringType()),
    ("merchant_id", T.LongType()),
    ("name", T.StringType()),
    ("has_active_status", T.BooleanType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
    ("tags", T.ArrayType(T.StringType(), True)),
    ("variants", T.ArrayType(VARIANT, True)),
    ("meta", META),
)

ITEM_DUMP = _schema(("line_no", T.LongType()), ("body", T.StringType()))

LOAD_HISTORY = _schema(
    ("load_id", T.LongType()),
    ("task_id", T.StringType()),
    ("run_date", T.DateType()),
    ("state", T.StringType()),
    ("num_row", T.LongType()),
    ("actdate", NTZ),
    ("duration_ms", T.LongType()),
)

SOURCE_TABLES = {
    "pos_transaction": POS_TRANSACTION,
    "transaction_changes": TRANSACTION_CHANGES,
    "transaction_detail": TRANSACTION_DETAIL,
    "transaction_addon_detail": TRANSACTION_ADDON_DETAIL,
    "transaction_detail_extend": TRANSACTION_DETAIL_EXTEND,
    "transaction_commission": TRANSACTION_COMMISSION,
    "transaction_has_payment_method": TRANSACTION_HAS_PAYMENT_METHOD,
    "transaction_has_promo": TRANSACTION_HAS_PROMO,
    "m_item_attribute": M_ITEM_ATTRIBUTE,
    "m_item_attribute_replica": M_ITEM_ATTRIBUTE_REPLICA,
    "item_documents": ITEM_DOCUMENTS,
    "item_dump": ITEM_DUMP,
    "load_history": LOAD_HISTORY,
}

AUDIT = _schema(
    ("task_id", T.StringType()),
    ("run_date", T.DateType()),
    ("state", T.StringType()),
    ("num_row", T.LongType()),
    ("actdate", NTZ),
    ("duration_ms", T.LongType()),
)
