"""Keep the sales marts right while corrections of stored sales arrive.

The feed may deliver changes late, twice or out of order.  So the table ``applied_changes`` remembers the log position
last applied to each header, deletions included, and older changes are passed over.  Corrections concern sales of all
dates, so micro-batches are stored first and applied together once the stream has caught up; each date is then rewritten
once a run, not once a micro-batch.  They are applied in steps that can all be repeated: note the dates they touch,
replace the facts, rewrite those dates of the marts, remember the positions, and empty the store of waiting changes last.
If a run breaks off, the next one repeats these steps whole, with the dates noted before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.operators.store import StoredTable
from tillflow.plans import changes as CH
from tillflow.plans import sales as S
from tillflow.schemas import TRANSACTION_CHANGES
from tillflow.session import run_folder
from tillflow.sources.tables import Sources
from tillflow.streaming.streams import read_landing, rebuild_sales_dates, run_until_caught_up
from tillflow.warehouse import Warehouse

#: Ids rise with arrival, so corrections of recent sales share few groups of so many ids.
IDS_PER_GROUP = 1_000_000
BATCH = T.StructField("batch", T.LongType())


def applied_changes(wh: Warehouse) -> StoredTable:
    """Per header the last applied change."""
    schema = T.StructType([T.StructField(n, T.LongType()) for n in (CH.KEY, "log_position", "delivery_no", "id_group")])
    return wh.table("applied_changes", schema, [CH.KEY], ["id_group"])


def malformed_changes(wh: Warehouse) -> StoredTable:
    """Changes that were not applied, as delivered, by micro-batch."""
    return wh.table("malformed_changes", T.StructType([*TRANSACTION_CHANGES.fields, BATCH]), None, ["batch"])


def waiting_changes(wh: Warehouse) -> StoredTable:
    """Well-formed changes that have yet to be applied, by micro-batch."""
    return wh.table("waiting_changes", T.StructType([*TRANSACTION_CHANGES.fields, BATCH]), None, ["batch"])


def touched_dates(wh: Warehouse) -> StoredTable:
    """Business dates that applied changes touch, by the last micro-batch applied with them."""
    return wh.table("touched_dates", T.StructType([T.StructField("date", T.DateType()), BATCH]), None, ["batch"])


def load_sales_marts(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    """The nightly state that the corrections start from: facts, hourly and daily mart of all headers."""
    src = Sources(spark, data_dir)
    fact = S.sales_fact(src.pos_transaction, src.transaction_detail, src.transaction_addon_detail,
                        src.transaction_commission, src.transaction_has_payment_method)
    wh.table("sales_fact").load(fact, "upsert", unique_by_construction=True)
    wh.table("sales_hourly").overwrite_partitions(S.sales_hourly(wh.table("sales_fact").read()))
    wh.table("sales_daily").overwrite_partitions(S.daily_from_hourly(wh.table("sales_hourly").read()))


def receive_corrections(changes: DataFrame, batch: int, wh: Warehouse) -> None:
    """Store one micro-batch of changes until they are applied, malformed ones aside; repeating it changes nothing."""
    number = F.lit(batch).cast("long").alias("batch")
    malformed_changes(wh).overwrite_partitions(changes.where(~CH.well_formed()).select("*", number), [(batch,)])
    waiting_changes(wh).overwrite_partitions(changes.where(CH.well_formed()).select("*", number), [(batch,)])


def apply_waiting(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    """Apply all waiting changes to the stored facts and marts, each touched date once; repeating it changes nothing."""
    waiting = waiting_changes(wh)
    batches = sorted(r.batch for r in waiting.read().select("batch").distinct().collect())
    if not batches:
        return
    applied, path = applied_changes(wh), f"{run_folder(spark, 'corrections')}/newest"
    position = F.struct("log_position", "delivery_no")
    newest = CH.newest_changes(waiting.read().drop("batch"))
    known = applied.read().select(CH.KEY, position.alias("known"))
    newest.join(known, CH.KEY, "left").where(F.col("known").isNull() | (position >= F.col("known"))).drop("known").write.parquet(path)
    newest = spark.read.schema(newest.schema).parquet(path)
    if not newest.isEmpty():
        src, facts, key = Sources(spark, data_dir), wh.table("sales_fact"), S.FACT + "id_transaction"
        fact = S.sales_fact(CH.headers_after(newest), src.transaction_detail, src.transaction_addon_detail,
                            src.transaction_commission, src.transaction_has_payment_method, restrict=True)
        ids = newest.select(F.col(CH.KEY).alias(key))
        low, high = ids.agg(F.min(key), F.max(key)).first()
        before = facts.read().where(F.col(key).between(low, high)).join(ids, key, "left_semi")
        after = CH.headers_after(newest).select(F.to_date("transaction_tgl").alias("date"))
        dates = before.select(F.col(S.FACT + "date").alias("date")).union(after).distinct()
        touched_dates(wh).load(dates.select("date", F.lit(batches[-1]).cast("long").alias("batch")), "append")
        facts.replace_keys(ids, fact)
        noted = touched_dates(wh).read().where(F.col("batch").isin(batches))
        rebuild_sales_dates(wh, [r.date for r in noted.select("date").distinct().collect()])
        group = F.floor(F.col(CH.KEY) / IDS_PER_GROUP).alias("id_group")
        applied.load(newest.select(CH.KEY, "log_position", "delivery_no", group), "replace", unique_by_construction=True)
    waiting.overwrite_partitions(spark.createDataFrame([], waiting.schema), [(b,) for b in batches])


def apply_corrections(spark: SparkSession, changes: DataFrame, batch: int, data_dir: str, wh: Warehouse) -> None:
    """Apply one micro-batch of changes, and any still waiting, to the stored facts and marts at once."""
    receive_corrections(changes, batch, wh)
    apply_waiting(spark, data_dir, wh)


def stream_corrections(spark: SparkSession, landing: str, data_dir: str, wh: Warehouse, checkpoint: str,
                       files_per_batch: int = 1) -> None:
    """Apply all changes that have arrived in ``landing`` since the last run, then stop.

    The first run loads the marts from the headers of ``data_dir``; child tables are read from there.
    """
    if not wh.table("sales_daily").exists():
        load_sales_marts(spark, data_dir, wh)

    def receive(changes: DataFrame, batch: int) -> None:
        receive_corrections(changes, batch, wh)

    apply_waiting(spark, data_dir, wh)  # what a run that broke off has left
    run_until_caught_up(read_landing(spark, landing, TRANSACTION_CHANGES, files_per_batch), receive, checkpoint)
    apply_waiting(spark, data_dir, wh)
