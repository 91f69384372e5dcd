"""A change feed of transaction headers: which changes are well-formed, which one holds, and the headers after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.relational import latest_per_key
from tillflow.schemas import POS_TRANSACTION

KEY = "id_transaction"
#: A header after an insert or update always has these.
REQUIRED = ["m_user_id_user", "m_cabang_id_cabang", "status", "transaction_tgl", "transaction_total", "updatedate"]


def well_formed() -> Column:
    """Whether a change is a known operation on a known header and brings what it must."""
    whole = F.lit(True)
    for c in REQUIRED:
        whole = whole & F.col(c).isNotNull()
    known = (F.col("op") == "delete") | (F.col("op").isin("insert", "update") & whole)
    return F.coalesce(known, F.lit(False)) & F.col(KEY).isNotNull() & F.col("log_position").isNotNull()


def newest_changes(changes: DataFrame) -> DataFrame:
    """Of each header's well-formed changes the last one the source made, whatever the order of delivery."""
    return latest_per_key(changes.where(well_formed()), [KEY], [F.col("log_position"), F.col("delivery_no")])


def headers_after(newest: DataFrame) -> DataFrame:
    """The changed headers as they are now; deleted ones are gone."""
    return newest.where("op != 'delete'").select(*POS_TRANSACTION.fieldNames())


def corrected_headers(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """All headers with every change applied."""
    newest = newest_changes(changes)
    return headers.join(newest.select(KEY), KEY, "left_anti").select(*POS_TRANSACTION.fieldNames()).unionByName(headers_after(newest))
