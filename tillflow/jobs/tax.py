"""Tax mart jobs: the tax fact load, rollups, daily runs and backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.audit import audited
from tillflow.operators.filters import day_window
from tillflow.operators.load import UPSERT
from tillflow.jobs.sales import window_dates
from tillflow.plans import tax as X
from tillflow.sources.tables import Sources
from tillflow.warehouse import Warehouse

DEFAULT_DAY = "2023-10-01"


def build_fact(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """The tax fact plan over the source tables of ``data_dir``."""
    src = Sources(spark, data_dir)
    return X.tax_fact(src.pos_transaction, src.transaction_detail, src.transaction_detail_extend, **kw)


def _store(wh: Warehouse, name: str, rows: DataFrame, touched=None) -> DataFrame:
    table = wh.table(name)
    table.overwrite_partitions(rows, touched)
    return table.read()


def tax_fact(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the tax fact over all dates and upsert it into the stored, date-partitioned table."""
    wh = warehouse or Warehouse.fresh(spark, "tax_fact")
    table = wh.table("tax_fact")
    table.load(build_fact(spark, data_dir), UPSERT, unique_by_construction=True)
    return table.read()


def run_tax_fact(spark: SparkSession, data_dir: str, wh: Warehouse, day) -> int:
    """One audited daily tax fact load for the closed local window of ``day``."""
    start, end = day_window(day)
    table = wh.table("tax_fact")

    def load() -> int:
        batch = build_fact(spark, data_dir, start=start, end=end)
        return table.load(batch, UPSERT, unique_by_construction=True)

    return audited(spark, wh.audit(), "tax_fact", day, load)


def tax_fact_run(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, warehouse: Warehouse | None = None) -> DataFrame:
    """The batch of one daily tax fact run, as stored after the upsert."""
    wh = warehouse or Warehouse.fresh(spark, "tax_fact_run")
    run_tax_fact(spark, data_dir, wh, day)
    start, end = day_window(day)
    ids = X.select_headers(Sources(spark, data_dir).pos_transaction, start, end).select(
        F.col("id_transaction").alias(X.FACT + "id_transaction"))
    d0, d1 = window_dates(day)
    stored = wh.table("tax_fact").read().where(F.col(X.FACT + "date").between(F.lit(d0), F.lit(d1)))
    return stored.join(ids, X.FACT + "id_transaction", "left_semi").select(*stored.columns)


def tax_daily(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Daily tax mart over all dates, written partitioned by date."""
    wh = warehouse or Warehouse.fresh(spark, "tax_daily")
    return _store(wh, "tax_daily", X.tax_daily(build_fact(spark, data_dir)))


def tax_monthly(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Monthly tax mart from the stored daily tax mart."""
    wh = warehouse or Warehouse.fresh(spark, "tax_monthly")
    return _store(wh, "tax_monthly", X.tax_monthly(tax_daily(spark, data_dir, wh)))


def tax_yearly(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Yearly tax mart from the stored monthly tax mart."""
    wh = warehouse or Warehouse.fresh(spark, "tax_yearly")
    return _store(wh, "tax_yearly", X.tax_yearly(tax_monthly(spark, data_dir, wh)))


def roll_up_tax_day(spark: SparkSession, wh: Warehouse, day) -> DataFrame:
    """Rebuild date ``day`` of the daily tax mart from the stored tax fact table."""
    d = dt.date.fromisoformat(str(day))
    fact = wh.table("tax_fact").read().where(F.col(X.FACT + "date") == F.lit(d))
    return _store(wh, "tax_daily", X.tax_daily(fact), touched=[(d,)]).where(F.col(X.MART + "date") == F.lit(d))


def tax_daily_run(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, warehouse: Warehouse | None = None) -> DataFrame:
    """One scheduled daily tax rollup: the rows of ``day`` replace that date in the daily tax mart."""
    wh = warehouse or Warehouse.fresh(spark, "tax_daily_run")
    d = dt.date.fromisoformat(str(day))
    fact = build_fact(spark, data_dir, start=f"{d} 00:00:00", end=f"{d + dt.timedelta(days=1)} 00:00:00", closed=False)
    return _store(wh, "tax_daily", X.tax_daily(fact), touched=[(d,)]).where(F.col(X.MART + "date") == F.lit(d))


def tax_backfill_range(spark: SparkSession, data_dir: str, first="2024-01-01", last="2024-03-31",
                       warehouse: Warehouse | None = None) -> DataFrame:
    """The daily tax mart for every date of a range, facts selected once with a half-open window."""
    wh = warehouse or Warehouse.fresh(spark, "tax_backfill_range")
    d0, d1 = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))
    fact = build_fact(spark, data_dir, start=f"{d0} 00:00:00", end=f"{d1 + dt.timedelta(days=1)} 00:00:00",
                      closed=False)
    days = [(d0 + dt.timedelta(days=i),) for i in range((d1 - d0).days + 1)]
    daily = _store(wh, "tax_daily", X.tax_daily(fact), touched=days)
    return daily.where(F.col(X.MART + "date").between(F.lit(d0), F.lit(d1)))


def tax_base_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tax base code of every transaction header."""
    from tillflow.functions.scalars import tax_base_code as code
    src = Sources(spark, data_dir)
    return src.pos_transaction.select("id_transaction", code(F.col("transaction_type_detail")).alias("base_type"))
