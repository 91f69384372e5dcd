"""Item-attribute jobs: cleansing steps, keyed loads into the replica, refreshes and the transfer job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions import cleanse as CL
from tillflow.operators.filters import day_window, filter_by_keyset as keyset, filter_interval
from tillflow.operators.history import keep_history
from tillflow.operators.load import APPEND, INSERT_IGNORE, REPLACE, UPSERT
from tillflow.operators.relational import align_to_target as align
from tillflow.operators.store import DerivedPartitions
from tillflow.sources.tables import Sources
from tillflow.warehouse import Warehouse

KEY = ["id"]


def replica_table(wh: Warehouse) -> DerivedPartitions:
    """The item-attribute replica of a warehouse (partitioned by creation month)."""
    return wh.replica()


def _attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).m_item_attribute


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item attributes with placeholder texts and NaN sort orders turned into NULL."""
    df = CL.normalize_nulls(_attrs(spark, data_dir), cols=["attribute_value", "sort_order"])
    return df.select("id", "attribute_value", "sort_order")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item attributes with '-' for missing values and 0 for a missing default flag."""
    df = CL.fill_defaults(_attrs(spark, data_dir), {"attribute_value": "-", "is_default": 0})
    return df.select("id", "attribute_value", "is_default")


def narrow_integral_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort orders narrowed to nullable bigint when they hold only whole numbers and NULLs."""
    return CL.narrow_integral_floats(_attrs(spark, data_dir).select("id", "sort_order"))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item attributes cast by a type map: flag to boolean, amount to bigint, sort order to smallint."""
    df = CL.cast_columns(_attrs(spark, data_dir), {"is_default": "boolean", "price_delta": "bigint",
                                                   "sort_order": "smallint"})
    return df.select("id", "is_default", "price_delta", "sort_order")


def null_epoch_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item attribute times with epoch placeholders turned into NULL."""
    return CL.null_epoch_timestamps(_attrs(spark, data_dir)).select("id", "created_at", "updated_at")


def convert_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item attributes converted for text export: doubles, time text and base64 hashes."""
    df = CL.convert_for_export(_attrs(spark, data_dir))
    return df.select("id", "price_delta", "created_at", "updated_at", "image_hash", "attribute_value")


def align_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row laid out like the replica table (same columns and types, replicated_at NULL)."""
    src = Sources(spark, data_dir)
    return align(src.m_item_attribute, src.m_item_attribute_replica.schema)


def _load(spark: SparkSession, data_dir: str, mode: str, job: str) -> DataFrame:
    """Seed a replica table from its last snapshot, then load every source row with ``mode``."""
    src = Sources(spark, data_dir)
    wh = Warehouse.fresh(spark, job)
    table = replica_table(wh)
    table.load(src.m_item_attribute_replica, APPEND)
    table.load(src.m_item_attribute, mode)
    return table.read()


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replica after appending every source row by column name."""
    return _load(spark, data_dir, APPEND, "load_append")


def load_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replica after inserting source rows whose id it lacks; existing rows win."""
    return _load(spark, data_dir, INSERT_IGNORE, "load_insert_ignore")


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replica after upserting every source row by id; replicated_at is kept for matched ids."""
    return _load(spark, data_dir, UPSERT, "load_upsert")


def load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replica after replacing whole rows by id with the source rows."""
    return _load(spark, data_dir, REPLACE, "load_replace")


def replica_batch(source: DataFrame, start, end) -> DataFrame:
    """Rows created in the closed local window, with NUL characters removed from their text."""
    return CL.remove_nul(filter_interval(source, "created_at", start, end))


def replica_refresh(spark: SparkSession, data_dir: str, day="2024-04-15") -> DataFrame:
    """One daily replica run: rows created on ``day`` are upserted into the replica by id."""
    src = Sources(spark, data_dir)
    wh = Warehouse.fresh(spark, "replica_refresh")
    table = replica_table(wh)
    table.load(src.m_item_attribute_replica, APPEND)
    start, end = day_window(day)
    table.load(replica_batch(src.m_item_attribute, start, end), UPSERT)
    return table.read()


def replica_backfill(spark: SparkSession, data_dir: str, first="2023-01-01", last="2024-06-30") -> DataFrame:
    """Every daily replica run of a span at once: one window, one keyed upsert.

    Consecutive closed windows overlap only at midnight; a row created exactly
    then is copied by both runs with the same values, so one upsert of the
    union equals the runs in order.
    """
    src = Sources(spark, data_dir)
    wh = Warehouse.fresh(spark, "replica_backfill")
    table = replica_table(wh)
    table.load(src.m_item_attribute_replica, APPEND)
    d1 = dt.date.fromisoformat(str(last)) + dt.timedelta(days=1)
    table.load(replica_batch(src.m_item_attribute, f"{first} 00:00:00", f"{d1} 00:00:00"), UPSERT)
    return table.read()


def attribute_history(spark: SparkSession, data_dir: str, run_at="2024-07-01 00:00:00",
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Every version of each item attribute with its validity, brought up to the source's state at ``run_at``.

    The first run opens a version for each row of the replica.  Unlike the daily copy by creation date, this also finds
    rows that the source changed or deleted later.
    """
    src, table = Sources(spark, data_dir), (warehouse or Warehouse.fresh(spark, "attribute_history")).attribute_history()
    if not table.exists():
        start = src.m_item_attribute_replica.withColumnRenamed("replicated_at", "valid_from")
        table.load(start.select("*", F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("is_current")), APPEND)
    keep_history(table, src.m_item_attribute, "id", run_at)
    return table.read()


def transfer_cleanse(df: DataFrame, drop: list[str], pattern: str = r"[\r\n\t]+",
                     casts: dict[str, str] | None = None, defaults: dict | None = None) -> DataFrame:
    """The generic transfer steps: drop, clean by pattern, null-normalise, strip NUL, narrow, cast, default."""
    df = df.drop(*drop)
    df = CL.clean_by_regex(df, pattern)
    df = CL.normalize_nulls(df, cols=[f.name for f in df.schema.fields if f.dataType.typeName() == "string"])
    df = CL.strip_control_chars(df, remove_cr=False)
    df = CL.narrow_integral_floats(df)
    if casts:
        df = CL.cast_columns(df, casts)
    if defaults:
        df = CL.fill_defaults(df, defaults, tokens=())
    return df


def table_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract item attributes, cleanse them and load them insert-ignore into a new table."""
    wh = Warehouse.fresh(spark, "table_transfer")
    rows = transfer_cleanse(_attrs(spark, data_dir), drop=["image_hash"], casts={"is_default": "boolean"},
                            defaults={"attribute_value": "-"})
    # partitioned by creation month, like the replica, so later daily transfers rebuild one month
    month = (F.trunc(F.col("created_at").cast("date"), "month"), T.DateType())
    table = DerivedPartitions(spark, wh.path("item_attribute_copy"), rows.schema, KEY, {"created_month": month})
    table.load(rows, INSERT_IGNORE)
    return table.read()


def filter_by_keyset(spark: SparkSession, data_dir: str, category: int = 4) -> DataFrame:
    """Headers whose id is among the complimentary-promo keys of an earlier step."""
    src = Sources(spark, data_dir)
    keys = src.transaction_has_promo.where(F.col("m_category_promo_id_category_promo") == category)
    rows = keyset(src.pos_transaction, keys, {"id_transaction": "transactions_id_transaction"})
    return rows.select("id_transaction", "m_user_id_user", "m_cabang_id_cabang", "transaction_tgl")
