"""Scheduling-shaped jobs: gating rollups on the load log, listing pending dates, the nightly close."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.jobs import sales as J
from tillflow.jobs import tax as TX
from tillflow.plans import sales as S
from tillflow.sources.tables import Sources
from tillflow.warehouse import Warehouse


def done_dates(log: DataFrame, task_id: str = "sales_fact") -> DataFrame:
    """Business dates with a successful load of ``task_id`` (exact, case-sensitive match)."""
    return (log.where((F.col("task_id") == task_id) & (F.col("state") == "success"))
            .select(F.col("run_date")).distinct())


def ready_periods(spark: SparkSession, data_dir: str, task_id: str = "sales_fact",
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Daily sales mart rows for the dates whose upstream fact load is recorded as done."""
    wh = warehouse or Warehouse.fresh(spark, "ready_periods")
    src = Sources(spark, data_dir)
    ready = done_dates(src.load_history, task_id).withColumnRenamed("run_date", S.FACT + "date")
    fact = J.build_fact(spark, data_dir).join(ready, S.FACT + "date", "left_semi")
    table = wh.table("sales_daily")
    table.overwrite_partitions(S.sales_daily(fact))
    return table.read()


def pending_periods(spark: SparkSession, data_dir: str, first="2023-01-01", last="2024-06-30",
                    task_id: str = "sales_fact") -> DataFrame:
    """Dates of a span without a successful load, with the state of their latest attempt."""
    log = Sources(spark, data_dir).load_history.where(F.col("task_id") == task_id)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
                                 .alias("run_date"))
    latest = (log.groupBy("run_date")
              .agg(F.max_by("state", F.struct("actdate", "load_id")).alias("last_state"),
                   F.bool_or(F.col("state") == "success").alias("done")))
    return (days.join(latest, "run_date", "left").where(~F.coalesce(F.col("done"), F.lit(False)))
            .select("run_date", "last_state"))


def daily_close(spark: SparkSession, data_dir: str, day="2023-10-01", warehouse: Warehouse | None = None) -> DataFrame:
    """The nightly job for ``day``: both fact loads, then the hourly, daily and tax rollups.

    The rollups start only when the audit table records both loads of ``day``
    as successful; a failing load raises before any mart is touched.
    """
    wh = warehouse or Warehouse.fresh(spark, "daily_close")
    J.run_sales_fact(spark, data_dir, wh, day)
    TX.run_tax_fact(spark, data_dir, wh, day)
    d = dt.date.fromisoformat(str(day))
    audit = wh.audit().read().where(F.col("run_date") == F.lit(d))
    done = {r["task_id"] for r in done_dates(audit, "sales_fact").select(F.lit("sales_fact").alias("task_id"))
            .union(done_dates(audit, "tax_fact").select(F.lit("tax_fact"))).collect()}
    if done != {"sales_fact", "tax_fact"}:
        raise RuntimeError(f"fact loads of {day} did not both succeed; marts left unchanged")
    TX.roll_up_tax_day(spark, wh, day)
    return J.roll_up_day(spark, wh, day)


