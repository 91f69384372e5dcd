"""Sales mart jobs: the fact load, rollups, scheduled runs and backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.audit import audited
from tillflow.operators.filters import day_window
from tillflow.operators.load import UPSERT
from tillflow.plans import sales as S
from tillflow.sources.tables import Sources, read_mart_period
from tillflow.warehouse import Warehouse

DEFAULT_DAY = "2023-10-01"


def build_fact(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """The sales fact plan over the source tables of ``data_dir`` (nothing is run)."""
    src = Sources(spark, data_dir)
    return S.sales_fact(src.pos_transaction, src.transaction_detail, src.transaction_addon_detail,
                        src.transaction_commission, src.transaction_has_payment_method, **kw)


def sales_fact(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the sales fact over all dates and upsert it into the stored, date-partitioned fact table."""
    wh = warehouse or Warehouse.fresh(spark, "sales_fact")
    table = wh.table("sales_fact")
    table.load(build_fact(spark, data_dir), UPSERT, unique_by_construction=True)
    return table.read()


def sales_fact_merchant(spark: SparkSession, data_dir: str, merchant: int = 1088421) -> DataFrame:
    """The sales fact of one merchant; child tables are semi-joined to its headers before summing."""
    return build_fact(spark, data_dir, merchant=merchant)


def run_sales_fact(spark: SparkSession, data_dir: str, wh: Warehouse, day) -> int:
    """One audited daily fact load: headers in the closed local window of ``day``, upserted by id."""
    start, end = day_window(day)
    table = wh.table("sales_fact")

    def load() -> int:
        batch = build_fact(spark, data_dir, start=start, end=end)
        return table.load(batch, UPSERT, unique_by_construction=True)

    return audited(spark, wh.audit(), "sales_fact", day, load)


def window_dates(day) -> tuple[dt.date, dt.date]:
    """Business dates a closed daily window touches: the day and the next (for a sale at midnight)."""
    start, end = day_window(day)
    return dt.date.fromisoformat(start[:10]), dt.date.fromisoformat(end[:10])


def sales_fact_run(spark: SparkSession, data_dir: str, day=DEFAULT_DAY,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """The batch of one daily fact run, as stored after the upsert."""
    wh = warehouse or Warehouse.fresh(spark, "sales_fact_run")
    run_sales_fact(spark, data_dir, wh, day)
    start, end = day_window(day)
    ids = S.select_headers(Sources(spark, data_dir).pos_transaction, start, end).select(
        F.col("id_transaction").alias(S.FACT + "id_transaction"))
    d0, d1 = window_dates(day)
    stored = wh.table("sales_fact").read().where(F.col(S.FACT + "date").between(F.lit(d0), F.lit(d1)))
    return stored.join(ids, S.FACT + "id_transaction", "left_semi").select(*stored.columns)


def load_audit(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """The audit row appended by one daily sales fact run."""
    wh = Warehouse.fresh(spark, "load_audit")
    run_sales_fact(spark, data_dir, wh, day)
    return wh.audit().read()


def _store(wh: Warehouse, name: str, rows: DataFrame, touched=None) -> DataFrame:
    table = wh.table(name)
    table.overwrite_partitions(rows, touched)
    return table.read()


def sales_hourly(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Hourly mart over all dates, written partitioned by date."""
    wh = warehouse or Warehouse.fresh(spark, "sales_hourly")
    return _store(wh, "sales_hourly", S.sales_hourly(build_fact(spark, data_dir)))


def sales_daily(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Daily mart over all dates, written partitioned by date."""
    wh = warehouse or Warehouse.fresh(spark, "sales_daily")
    return _store(wh, "sales_daily", S.sales_daily(build_fact(spark, data_dir)))


def sales_monthly(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Monthly mart, rolled up from the stored daily mart."""
    wh = warehouse or Warehouse.fresh(spark, "sales_monthly")
    daily = sales_daily(spark, data_dir, wh)
    return _store(wh, "sales_monthly", S.sales_monthly(daily))


def sales_yearly(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Yearly mart, rolled up from the stored monthly mart."""
    wh = warehouse or Warehouse.fresh(spark, "sales_yearly")
    monthly = sales_monthly(spark, data_dir, wh)
    return _store(wh, "sales_yearly", S.sales_yearly(monthly))


def sales_month_to_date(spark: SparkSession, data_dir: str, day="2024-02-15",
                        warehouse: Warehouse | None = None) -> DataFrame:
    """The monthly run for ``day``: month-to-date sums replacing that month in the monthly mart."""
    wh = warehouse or Warehouse.fresh(spark, "sales_month_to_date")
    d = dt.date.fromisoformat(str(day))
    sales_daily(spark, data_dir, wh)
    daily = read_mart_period(spark, wh.path("sales_daily"), S.DAILY_SCHEMA, S.DAILY + "date", d.replace(day=1), d)
    monthly = _store(wh, "sales_monthly", S.sales_monthly(daily), touched=[(d.year, d.month)])
    return monthly.where((F.col(S.MONTHLY + "year") == d.year) & (F.col(S.MONTHLY + "month") == d.month))


def roll_up_day(spark: SparkSession, wh: Warehouse, day) -> DataFrame:
    """Rebuild date ``day`` of the hourly and daily marts from the stored fact table."""
    d = dt.date.fromisoformat(str(day))
    fact = wh.table("sales_fact").read().where(F.col(S.FACT + "date") == F.lit(d))
    hourly = _store(wh, "sales_hourly", S.sales_hourly(fact), touched=[(d,)])
    daily = S.daily_from_hourly(hourly.where(F.col(S.HOURLY + "date") == F.lit(d)))
    return _store(wh, "sales_daily", daily, touched=[(d,)]).where(F.col(S.DAILY + "date") == F.lit(d))


def sales_daily_run(spark: SparkSession, data_dir: str, day=DEFAULT_DAY,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """One scheduled rollup run: hourly and daily rows of ``day`` replace that date in both marts."""
    wh = warehouse or Warehouse.fresh(spark, "sales_daily_run")
    d = dt.date.fromisoformat(str(day))
    fact = build_fact(spark, data_dir, start=f"{d} 00:00:00", end=f"{d + dt.timedelta(days=1)} 00:00:00", closed=False)
    hourly = _store(wh, "sales_hourly", S.sales_hourly(fact), touched=[(d,)])
    daily = S.daily_from_hourly(hourly.where(F.col(S.HOURLY + "date") == F.lit(d)))
    return _store(wh, "sales_daily", daily, touched=[(d,)]).where(F.col(S.DAILY + "date") == F.lit(d))


def read_mart_month(spark: SparkSession, data_dir: str, start="2024-03-01", end="2024-03-31") -> DataFrame:
    """Store the daily mart, then read back one period, pruned to that period's partitions."""
    wh = Warehouse.fresh(spark, "read_mart_period")
    sales_daily(spark, data_dir, wh)
    return read_mart_period(spark, wh.path("sales_daily"), S.DAILY_SCHEMA, S.DAILY + "date", start, end)


def backfill_range(spark: SparkSession, data_dir: str, first="2023-03-01", last="2023-03-31",
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Every date of a range in one job: facts selected once with a half-open window, then rolled up."""
    wh = warehouse or Warehouse.fresh(spark, "backfill_range")
    d0, d1 = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))
    fact = build_fact(spark, data_dir, start=f"{d0} 00:00:00", end=f"{d1 + dt.timedelta(days=1)} 00:00:00",
                      closed=False)
    wh.table("sales_fact").load(fact, UPSERT, unique_by_construction=True)
    stored = wh.table("sales_fact").read().where(F.col(S.FACT + "date").between(F.lit(d0), F.lit(d1)))
    days = [(d0 + dt.timedelta(days=i),) for i in range((d1 - d0).days + 1)]
    daily = _store(wh, "sales_daily", S.sales_daily(stored), touched=days)
    return daily.where(F.col(S.DAILY + "date").between(F.lit(d0), F.lit(d1)))
