"""Complimentary-sale fact: authorised free sales, one row per transaction.

The promo value is the largest complimentary promo of the sale.  The row id
is a UUID derived from the transaction id, so reruns keep it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.scalars import COMPLIMENT_PROMO, VALID_STATUS, local_to_utc, surrogate_uuid
from tillflow.operators.filters import in_window
from tillflow.plans.sales import OUTLET, _struct, conform
from tillflow.schemas import MONEY

PREFIX = "raw_mart_compliment_"
SCHEMA = _struct([(PREFIX + "no", T.StringType()), (PREFIX + "transaction_id", T.LongType()),
                  ("m_user_id_user", T.LongType()), ("m_cabang_id_cabang", T.LongType()),
                  (PREFIX + "no_nota", T.StringType()), (PREFIX + "datetime", T.TimestampNTZType()),
                  (PREFIX + "date", T.DateType()), (PREFIX + "cashier_id", T.LongType()),
                  (PREFIX + "product_qty", T.IntegerType()), (PREFIX + "auth_id", T.LongType()),
                  (PREFIX + "value", MONEY), (PREFIX + "note", T.StringType())])


def compliment_fact(header: DataFrame, promos: DataFrame, start=None, end=None, closed: bool = True,
                    category: int = COMPLIMENT_PROMO, purposes=("5",), restrict: bool | None = None) -> DataFrame:
    """Authorised sales (status valid, purpose sale, authoriser and cashier set) with a complimentary promo, one row each."""
    h = header.where((F.col("status") == VALID_STATUS) & F.col("transaction_purpose").isin(*purposes)
                     & F.col("transaction_otoritas").isNotNull() & F.col("transaction_id_kasir_bayar").isNotNull())
    if start is not None:
        h = h.where(in_window(F.col("transaction_tgl"), start, end, closed))
    p = promos.where(F.col("m_category_promo_id_category_promo") == category)
    if (start is not None) if restrict is None else restrict:
        p = p.join(h.select(F.col("id_transaction").alias("transactions_id_transaction")),
                   "transactions_id_transaction", "left_semi")
    best = (p.groupBy(F.col("transactions_id_transaction").alias("id_transaction"))
            .agg(F.max("transaction_promo_value").alias("value")))
    j = h.join(best, "id_transaction")
    fact = j.select(
        surrogate_uuid(F.col("id_transaction")).alias(PREFIX + "no"),
        F.col("id_transaction").alias(PREFIX + "transaction_id"), *OUTLET,
        F.col("transaction_no_nota").alias(PREFIX + "no_nota"),
        local_to_utc(F.col("transaction_tgl")).alias(PREFIX + "datetime"),
        F.to_date("transaction_tgl").alias(PREFIX + "date"),
        F.col("transaction_id_kasir_bayar").alias(PREFIX + "cashier_id"),
        F.col("transaction_jumlah_pesanan").alias(PREFIX + "product_qty"),
        F.col("transaction_otoritas").alias(PREFIX + "auth_id"),
        F.col("value").alias(PREFIX + "value"),
        F.regexp_replace(F.col("transaction_catatan"), "\u0000", "").alias(PREFIX + "note"),
    )
    return conform(fact, SCHEMA)
