"""Report jobs over the sales facts and marts of a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.jobs import sales as J
from tillflow.plans import reports as R
from tillflow.plans import sales as S
from tillflow.sources.tables import Sources
from tillflow.session import shared_root
from tillflow.warehouse import Warehouse

log = logging.getLogger(__name__)


def outlet_top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten outlets with the highest net sales per calendar month, from the daily mart."""
    return R.outlet_top_sales(S.sales_daily(J.build_fact(spark, data_dir)))


def merchant_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's month: net sales, refunds, transactions, fact rows and average ticket."""
    return R.merchant_month_summary(J.build_fact(spark, data_dir))


def refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund rows, rate and amount per outlet and month."""
    return R.refund_rate(J.build_fact(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payments per merchant broken down by payment method."""
    src = Sources(spark, data_dir)
    return R.payment_method_mix(src.pos_transaction, src.transaction_has_payment_method)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quantity, gross sales, line and transaction counts per product."""
    src = Sources(spark, data_dir)
    return R.product_sales(src.pos_transaction, src.transaction_detail)


def top_products_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's five best-selling products by quantity over all dates."""
    src = Sources(spark, data_dir)
    return R.top_products_per_merchant(src.pos_transaction, src.transaction_detail)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days and average sales per outlet and hour of day, from the hourly mart."""
    return R.hourly_profile(S.sales_hourly(J.build_fact(spark, data_dir)))


def approx_distinct_cashiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cashiers per merchant and month (about 1% standard error)."""
    return R.approx_distinct_cashiers(Sources(spark, data_dir).pos_transaction)


def approx_active_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated outlets with valid sales per date (about 0.5% standard error)."""
    return R.approx_active_outlets(Sources(spark, data_dir).pos_transaction)


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of each merchant's non-refund sale values."""
    return R.approx_basket_quantiles(J.build_fact(spark, data_dir))


def sales_mart_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact, hourly and daily marts as the nightly jobs do, then compare them per date."""
    wh = Warehouse.fresh(spark, "sales_mart_reconcile")
    fact = J.sales_fact(spark, data_dir, wh)
    hourly = wh.table("sales_hourly")
    hourly.overwrite_partitions(S.sales_hourly(fact))
    daily = wh.table("sales_daily")
    daily.overwrite_partitions(S.sales_daily(fact))
    # one row per date: materialise it once for both the warning and the caller
    shared_root(spark)
    report = R.sales_mart_reconcile(fact, hourly.read(), daily.read()).checkpoint()
    bad = inconsistent_dates(report).select("date").orderBy("date").collect()
    if bad:
        log.warning("sales marts disagree on %d dates: %s", len(bad), ", ".join(str(r[0]) for r in bad))
    return report


def inconsistent_dates(report: DataFrame) -> DataFrame:
    """The dates a reconcile report flags."""
    return report.where(~F.col("consistent"))


def tax_mart_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tax fact and the daily tax mart as the nightly jobs do, then compare them per date."""
    from tillflow.jobs import tax as TX
    from tillflow.plans import tax as X
    wh = Warehouse.fresh(spark, "tax_mart_reconcile")
    fact = TX.tax_fact(spark, data_dir, wh)
    daily = wh.table("tax_daily")
    daily.overwrite_partitions(X.tax_daily(fact))
    return R.tax_mart_reconcile(fact, daily.read())


def outlet_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlets' trading spans with the days missing in between, to spot tills that stopped syncing."""
    return R.outlet_day_gaps(S.sales_daily(J.build_fact(spark, data_dir)))
