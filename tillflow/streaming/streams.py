"""Continuous maintenance of facts, marts and keyed tables with Structured Streaming.

Each stream reads new files of a landing folder in arrival (modification
time) order, a few files per micro-batch, and applies every micro-batch with
``foreachBatch``.  The checkpoint records which files were applied, so a
restarted stream resumes after the last committed batch.  ``foreachBatch``
is at-least-once, so every batch action is idempotent: facts are upserted by
id and mart dates are recomputed from the stored facts, never incremented.
Child tables are static and read whole; each batch semi-joins them to its
own transaction ids.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.operators.load import REPLACE, UPSERT
from tillflow.operators.relational import latest_per_key
from tillflow.plans import compliment as C
from tillflow.plans import documents as D
from tillflow.plans import sales as S
from tillflow.plans import tax as X
from tillflow.schemas import ITEM_DOCUMENTS, M_ITEM_ATTRIBUTE, POS_TRANSACTION
from tillflow.session import run_folder
from tillflow.sources.tables import Sources
from tillflow.warehouse import Warehouse

BUCKETS = 16


def read_landing(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """New files of a landing folder as a stream, oldest first, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch))
            .option("latestFirst", "false").parquet(landing))


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        name: str | None = None) -> None:
    """Apply every available micro-batch with ``handler``, then stop (``availableNow`` trigger)."""
    writer = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or checkpoint} failed: {query.exception()}")


def with_bucket(df: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Hash bucket of a key, so keyed streams rewrite only the buckets a batch touches."""
    return df.withColumn("key_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def newest_headers(batch: DataFrame) -> DataFrame:
    """The last written version of each transaction in a batch; a live feed may deliver several.

    Most arrive once, so only the rows of the others are shuffled and compared.
    """
    key = "id_transaction"
    repeated = batch.groupBy(F.col(key).alias("__repeated")).count().where("count > 1").select("__repeated")
    if repeated.isEmpty():
        return batch
    same = F.col(key).eqNullSafe(F.col("__repeated"))
    newest = latest_per_key(batch.join(repeated, same, "left_semi"), [key], [F.col("updatedate")])
    return batch.join(repeated, same, "left_anti").unionByName(newest)


def batch_headers(batch: DataFrame) -> DataFrame:
    """The newest headers of a batch, found once and stored: every child table is matched with them."""
    newest = newest_headers(batch)
    path = f"{run_folder(batch.sparkSession, 'batch_headers')}/newest"
    newest.write.parquet(path)
    return batch.sparkSession.read.schema(newest.schema).parquet(path)


def stream_sales_fact(spark: SparkSession, landing: str, data_dir: str, wh: Warehouse, checkpoint: str,
                      files_per_batch: int = 1, rollup: bool = False) -> None:
    """Upsert the facts of arriving headers; with ``rollup`` also rewrite the touched mart dates."""
    src = Sources(spark, data_dir)
    lines, addons = src.transaction_detail, src.transaction_addon_detail
    commissions, payments = src.transaction_commission, src.transaction_has_payment_method

    def apply(batch: DataFrame, epoch: int) -> None:
        table = wh.table("sales_fact")
        fact = S.sales_fact(batch_headers(batch), lines, addons, commissions, payments, restrict=True)
        table.load(fact, UPSERT, unique_by_construction=True)
        if rollup and table.last_touched:
            rebuild_sales_dates(wh, [t[0] for t in table.last_touched])

    run_until_caught_up(read_landing(spark, landing, POS_TRANSACTION, files_per_batch), apply, checkpoint)


def rebuild_sales_dates(wh: Warehouse, dates: list) -> None:
    """Recompute the hourly and daily marts for ``dates`` from the stored fact table."""
    fact = wh.table("sales_fact").read().where(F.col(S.FACT + "date").isin(*dates))
    hourly_t = wh.table("sales_hourly")
    hourly_t.overwrite_partitions(S.sales_hourly(fact), touched=[(d,) for d in dates])
    hourly = hourly_t.read().where(F.col(S.HOURLY + "date").isin(*dates))
    wh.table("sales_daily").overwrite_partitions(S.daily_from_hourly(hourly), touched=[(d,) for d in dates])


def stream_tax_daily(spark: SparkSession, landing: str, data_dir: str, wh: Warehouse, checkpoint: str,
                     files_per_batch: int = 1) -> None:
    """Upsert the tax facts of arriving headers and rewrite the touched dates of the daily tax mart."""
    src = Sources(spark, data_dir)
    lines, extensions = src.transaction_detail, src.transaction_detail_extend

    def apply(batch: DataFrame, epoch: int) -> None:
        table = wh.table("tax_fact")
        table.load(X.tax_fact(batch_headers(batch), lines, extensions, restrict=True), UPSERT, unique_by_construction=True)
        if table.last_touched:
            dates = [t[0] for t in table.last_touched]
            stored = wh.table("tax_fact").read().where(F.col(X.FACT + "date").isin(*dates))
            wh.table("tax_daily").overwrite_partitions(X.tax_daily(stored), touched=[(d,) for d in dates])

    run_until_caught_up(read_landing(spark, landing, POS_TRANSACTION, files_per_batch), apply, checkpoint)


def stream_compliment(spark: SparkSession, landing: str, data_dir: str, wh: Warehouse, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Upsert the complimentary sales of arriving headers by transaction id."""
    promos = Sources(spark, data_dir).transaction_has_promo

    def apply(batch: DataFrame, epoch: int) -> None:
        wh.table("compliment").load(C.compliment_fact(batch_headers(batch), promos, restrict=True), UPSERT,
                                    unique_by_construction=True)

    run_until_caught_up(read_landing(spark, landing, POS_TRANSACTION, files_per_batch), apply, checkpoint)


def replica_stream_table(wh: Warehouse):
    """The live replica, partitioned by creation month: arriving rows touch the newest months only."""
    return wh.replica()


def stream_upsert(spark: SparkSession, landing: str, replica: DataFrame, wh: Warehouse, checkpoint: str,
                  files_per_batch: int = 1) -> None:
    """Upsert arriving item-attribute rows into the replica by id (seeded from ``replica`` once)."""
    table = replica_stream_table(wh)
    if not table.exists():
        table.load(replica, "append")

    def apply(batch: DataFrame, epoch: int) -> None:
        table.load(batch, UPSERT)

    run_until_caught_up(read_landing(spark, landing, M_ITEM_ATTRIBUTE, files_per_batch), apply, checkpoint)


def document_stream_table(wh: Warehouse):
    """The live document table with each row's version instant, partitioned by key bucket."""
    schema = T.StructType([T.StructField(n, T.StringType()) if n not in ("merchant_id", "is_active")
                           else T.StructField(n, T.LongType() if n == "merchant_id" else T.BooleanType())
                           for n in ["id", "merchant_id", "name", "is_active", "created_at", "updated_at",
                                     "tags", "variants", "meta"]]
                          + [T.StructField("version", T.TimestampType()), T.StructField("key_bucket", T.IntegerType())])
    return wh.table("item_documents_live", schema, keys=["id"], partition_cols=["key_bucket"])


def stream_document_upsert(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str,
                           files_per_batch: int = 1) -> None:
    """Apply arriving document versions so the newest ``updated_at`` per id wins, whatever the order."""
    table = document_stream_table(wh)
    zone = spark.conf.get("spark.sql.session.timeZone")

    def apply(batch: DataFrame, epoch: int) -> None:
        newest = D.latest_documents(batch)
        rows = with_bucket(D.upsert_rows(newest, zone).join(
            newest.select(F.col("_id").alias("id"), F.col("updated_at").alias("version")), "id"), "id")
        stored = table.read().join(rows.select("id"), "id", "left_semi")
        both = rows.withColumn("arrival", F.lit(1)).unionByName(stored.withColumn("arrival", F.lit(0)))
        winners = latest_per_key(both, ["id"], [F.col("version").isNotNull(), F.col("version"),
                                                F.lit(0) - F.col("arrival")]).drop("arrival")
        table.load(winners, REPLACE)

    run_until_caught_up(read_landing(spark, landing, ITEM_DOCUMENTS, files_per_batch), apply, checkpoint)
