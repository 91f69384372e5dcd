"""Where the jobs keep their tables, and how each table is laid out.

Fact tables and daily marts are partitioned by business date, monthly marts
by year and month, yearly marts by year.  Keyed tables name their key so the
loaders can enforce it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.operators.store import DerivedPartitions, StoredTable
from tillflow.plans import compliment as C
from tillflow.plans import sales as S
from tillflow.plans import tax as X
from tillflow.schemas import AUDIT, M_ITEM_ATTRIBUTE, M_ITEM_ATTRIBUTE_REPLICA
from tillflow.session import run_folder

LAYOUTS = {
    # table: (schema, key columns, partition columns)
    "sales_fact": (S.FACT_SCHEMA, [S.FACT + "id_transaction"], [S.FACT + "date"]),
    "sales_hourly": (S.HOURLY_SCHEMA, None, [S.HOURLY + "date"]),
    "sales_daily": (S.DAILY_SCHEMA, None, [S.DAILY + "date"]),
    "sales_monthly": (S.MONTHLY_SCHEMA, None, [S.MONTHLY + "year", S.MONTHLY + "month"]),
    "sales_yearly": (S.YEARLY_SCHEMA, None, [S.YEARLY + "year"]),
    "tax_fact": (X.FACT_SCHEMA, [X.FACT + "id_transaction"], [X.FACT + "date"]),
    "tax_daily": (X.DAILY_SCHEMA, None, [X.MART + "date"]),
    "tax_monthly": (X.MONTHLY_SCHEMA, None, [X.MART + "year", X.MART + "month"]),
    "tax_yearly": (X.YEARLY_SCHEMA, None, [X.MART + "year"]),
    "compliment": (C.SCHEMA, [C.PREFIX + "transaction_id"], [C.PREFIX + "date"]),
    "load_audit": (AUDIT, None, None),
}


def created_month() -> dict:
    """Partitions by the month in which a row was created."""
    return {"created_month": (F.trunc(F.col("created_at").cast("date"), "month"), T.DateType())}


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Warehouse":
        """A new, empty warehouse below the session's shared folder."""
        return cls(spark, run_folder(spark, job))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: T.StructType | None = None, keys: list[str] | None = None,
              partition_cols: list[str] | None = None) -> StoredTable:
        """A stored table; the named tables of ``LAYOUTS`` bring their own layout."""
        if name in LAYOUTS:
            schema, keys, partition_cols = LAYOUTS[name]
        return StoredTable(self.spark, self.path(name), schema, keys, partition_cols)

    def audit(self) -> StoredTable:
        return self.table("load_audit")

    def replica(self) -> DerivedPartitions:
        """The item-attribute replica, partitioned by creation month.

        A daily refresh copies rows created on one date, so it rebuilds one
        month of the replica instead of rewriting the whole table.
        """
        return DerivedPartitions(self.spark, self.path("item_attribute_replica"), M_ITEM_ATTRIBUTE_REPLICA,
                                 ["id"], created_month())

    def attribute_history(self) -> DerivedPartitions:
        """All versions of the item attributes, partitioned like the replica."""
        validity = [T.StructField(n, T.TimestampNTZType()) for n in ("valid_from", "valid_to")]
        schema = T.StructType([*M_ITEM_ATTRIBUTE.fields, *validity, T.StructField("is_current", T.BooleanType())])
        return DerivedPartitions(self.spark, self.path("item_attribute_history"), schema, ["id", "valid_from"], created_month())
