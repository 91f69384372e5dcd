"""Complimentary-sale jobs: the full fact, a daily run, and a per-cashier report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.filters import day_window
from tillflow.operators.load import UPSERT
from tillflow.jobs.sales import window_dates
from tillflow.plans import compliment as C
from tillflow.sources.tables import Sources
from tillflow.warehouse import Warehouse

DEFAULT_DAY = "2023-10-01"


def build_fact(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """The complimentary-sale plan over the source tables of ``data_dir``."""
    src = Sources(spark, data_dir)
    return C.compliment_fact(src.pos_transaction, src.transaction_has_promo, **kw)


def compliment_fact(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """All complimentary sales, upserted into the compliment table by transaction id."""
    wh = warehouse or Warehouse.fresh(spark, "compliment_fact")
    table = wh.table("compliment")
    table.load(build_fact(spark, data_dir), UPSERT, unique_by_construction=True)
    return table.read()


def compliment_run(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, warehouse: Warehouse | None = None) -> DataFrame:
    """One daily run: complimentary sales in the closed local window of ``day``, upserted by id."""
    wh = warehouse or Warehouse.fresh(spark, "compliment_run")
    start, end = day_window(day)
    batch = build_fact(spark, data_dir, start=start, end=end)
    table = wh.table("compliment")
    table.load(batch, UPSERT, unique_by_construction=True)
    ids = batch.select(C.PREFIX + "transaction_id")
    first, last = window_dates(day)
    stored = table.read().where(F.col(C.PREFIX + "date").between(F.lit(first), F.lit(last)))
    return stored.join(ids, C.PREFIX + "transaction_id", "left_semi").select(*stored.columns)


def cashier_compliments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complimentary sales and their value per cashier and month."""
    fact = build_fact(spark, data_dir)
    d = F.col(C.PREFIX + "date")
    return (fact.groupBy(F.col(C.PREFIX + "cashier_id").alias("cashier_id"), F.year(d).alias("year"),
                         F.month(d).alias("month"))
            .agg(F.count(F.lit(1)).alias("compliments"),
                 F.sum(C.PREFIX + "value").cast("decimal(38,8)").alias("value")))
