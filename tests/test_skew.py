"""A hot key holding a third of the rows: results stay whole and writes split the hot partition."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tillflow.operators.store import StoredTable
from tillflow.plans import reports as R
from tillflow.plans import sales as S
from tillflow import schemas


def _headers(spark, n):
    # made-up sales: a third of them on one date, merchant and outlet
    hot = dt.datetime(2024, 1, 1, 12)
    rows = []
    for i in range(n):
        t = hot if i % 3 == 0 else dt.datetime(2024, 1, 2) + dt.timedelta(hours=i % 500)
        rows.append((i, 1 if i % 3 == 0 else 2 + i % 7, 10, t, t, "1", "5", 1, Decimal("10.00"), None, Decimal(0),
                     Decimal(0), None, 0, 1, f"N{i}", None, None, Decimal(0), 5, None, 1, None, t))
    return spark.createDataFrame(rows, schemas.POS_TRANSACTION)


def test_hot_group_results_are_whole(spark):
    n = 3000
    h = _headers(spark, n)
    empty = {k: spark.createDataFrame([], s) for k, s in [
        ("lines", schemas.TRANSACTION_DETAIL), ("addons", schemas.TRANSACTION_ADDON_DETAIL),
        ("comm", schemas.TRANSACTION_COMMISSION), ("pay", schemas.TRANSACTION_HAS_PAYMENT_METHOD)]}
    fact = S.sales_fact(h, empty["lines"], empty["addons"], empty["comm"], empty["pay"])
    daily = S.sales_daily(fact)
    assert daily.agg(F.sum(S.DAILY + "transaction")).first()[0] == n
    hot = daily.where(F.col(S.DAILY + "date") == dt.date(2024, 1, 1)).first()
    assert hot[S.DAILY + "transaction"] == n // 3
    summary = R.merchant_month_summary(fact).where(F.col("m_user_id_user") == 1).first()
    assert summary["fact_rows"] == n // 3


def test_rebalanced_write_splits_hot_date(spark):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        df = spark.range(30000).select(
            F.when(F.col("id") % 3 == 0, F.lit(dt.date(2024, 1, 1))).otherwise(
                F.date_add(F.lit(dt.date(2024, 1, 2)), (F.col("id") % 20).cast("int"))).alias("d"),
            F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("pad"))
        path = tempfile.mkdtemp(prefix="tillflow-skew-") + "/t"
        table = StoredTable(spark, path, df.schema, partition_cols=["d"])
        table.overwrite_partitions(df)
        hot_files = [f for f in os.listdir(f"{path}/d=2024-01-01") if f.endswith(".parquet")]
        cold_files = [f for f in os.listdir(f"{path}/d=2024-01-05") if f.endswith(".parquet")]
        assert len(hot_files) > len(cold_files) >= 1
        assert table.read().count() == 30000
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
