"""Data-quality jobs over the source tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans import quality as Q
from tillflow.sources.tables import Sources
from tillflow.session import shared_root
from tillflow.warehouse import Warehouse


def header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine headers that break source rules; the clean rows are what fact jobs should read."""
    wh = Warehouse.fresh(spark, "header_validation")
    checked = Q.header_rule_breaks(Sources(spark, data_dir).pos_transaction)
    bad = checked.where(F.size("reasons") > 0).select("id_transaction", "reasons")
    quarantine = wh.table("pos_transaction_quarantine", bad.schema, keys=["id_transaction"])
    quarantine.load(bad, "append")
    return quarantine.read()


def passing_headers(header: DataFrame) -> DataFrame:
    """Headers that break no source rule, unchanged."""
    return Q.header_rule_breaks(header).where(F.size("reasons") == 0).drop("reasons")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales written after the daily fact run of their date had started."""
    return Q.late_arrivals(Sources(spark, data_dir).pos_transaction)


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows pointing at missing headers or lines; the summary is also quarantined."""
    src = Sources(spark, data_dir)
    children = {
        "transaction_detail": (src.transaction_detail, "transactions_id_transaction", "header"),
        "transaction_commission": (src.transaction_commission, "transactions_id_transaction", "header"),
        "transaction_has_payment_method": (src.transaction_has_payment_method, "transaction_id_transaction", "header"),
        "transaction_has_promo": (src.transaction_has_promo, "transactions_id_transaction", "header"),
        "transaction_addon_detail": (src.transaction_addon_detail, "transaction_detail_id_transaction_detail", "line"),
        "transaction_detail_extend": (src.transaction_detail_extend, "transaction_detail_id_transaction_detail", "line"),
    }
    parents = {"header": src.pos_transaction.select("id_transaction"),
               "line": src.transaction_detail.select("id_transaction_detail")}
    found = Q.orphan_children(children, parents)
    wh = Warehouse.fresh(spark, "orphan_children")
    quarantine = wh.table("orphan_children", found.schema)
    quarantine.load(found, "append")
    return quarantine.read()


def duplicate_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical repeated rows of the keyless child tables, per table and transaction."""
    src = Sources(spark, data_dir)
    return Q.duplicate_child_rows({
        "transaction_commission": (src.transaction_commission, "transactions_id_transaction"),
        "transaction_has_payment_method": (src.transaction_has_payment_method, "transaction_id_transaction"),
        "transaction_has_promo": (src.transaction_has_promo, "transactions_id_transaction"),
    })


def replica_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids missing from the replica or the source, and ids whose shared columns differ."""
    src = Sources(spark, data_dir)
    return Q.replica_diff(src.m_item_attribute, src.m_item_attribute_replica)


def split_bill_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root receipt and depth of every split bill; rounds are checkpointed to the shared folder."""
    shared_root(spark)
    return Q.split_bill_roots(Sources(spark, data_dir).pos_transaction)


def paid_vs_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid paid sales whose paid amount differs from the sum of their payment rows."""
    src = Sources(spark, data_dir)
    return Q.paid_vs_payments(src.pos_transaction, src.transaction_has_payment_method)
