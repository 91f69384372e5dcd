"""Laws between jobs: rollup levels agree, batch equals day-by-day runs, results ignore partitioning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillflow.jobs import runs, sales, tax
from tillflow.plans import sales as S
from tillflow.plans import tax as X
from tillflow.warehouse import Warehouse


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def totals(df, prefix, measures):
    return df.agg(*[F.sum(prefix + m).alias(m) for m in measures]).first().asDict()


def test_rollup_levels_agree(spark, small):
    wh = Warehouse.fresh(spark, "law_levels")
    yearly = sales.sales_yearly(spark, small, wh)
    fact = sales.build_fact(spark, small)
    levels = [(S.sales_hourly(fact), S.HOURLY), (wh.table("sales_daily").read(), S.DAILY),
              (wh.table("sales_monthly").read(), S.MONTHLY), (yearly, S.YEARLY)]
    sums = [totals(df, p, S.MEASURES) for df, p in levels]
    assert all(s == sums[0] for s in sums)


def test_tax_levels_agree(spark, small):
    wh = Warehouse.fresh(spark, "law_tax")
    yearly = tax.tax_yearly(spark, small, wh)
    daily = wh.table("tax_daily").read()
    assert totals(daily, X.MART, X.MEASURES) == totals(yearly, X.MART, X.MEASURES)


def test_backfill_equals_day_by_day_runs(spark, small):
    days = [dt.date(2023, 3, 1) + dt.timedelta(days=i) for i in range(5)]
    one = sales.backfill_range(spark, small, first=str(days[0]), last=str(days[-1]))
    wh = Warehouse.fresh(spark, "law_day_by_day")
    for d in days:
        sales.run_sales_fact(spark, small, wh, d)
    for d in days:
        sales.roll_up_day(spark, wh, d)
    by_day = wh.table("sales_daily").read().where(F.col(S.DAILY + "date").isin(*days))
    assert same(one, by_day)


def test_rerun_changes_nothing(spark, small):
    wh = Warehouse.fresh(spark, "law_rerun")
    first = runs.daily_close(spark, small, "2023-10-01", wh).collect()
    facts = wh.table("sales_fact").read().count()
    second = runs.daily_close(spark, small, "2023-10-01", wh).collect()
    assert sorted(first) == sorted(second) and wh.table("sales_fact").read().count() == facts


def test_failed_load_leaves_marts(spark, small, tmp_path):
    wh = Warehouse.fresh(spark, "law_failure")
    runs.daily_close(spark, small, "2023-10-01", wh)
    before = wh.table("sales_daily").read().collect()
    with pytest.raises(Exception):
        runs.daily_close(spark, str(tmp_path / "missing"), "2023-10-01", wh)
    assert sorted(wh.table("sales_daily").read().collect()) == sorted(before)
    states = [r["state"] for r in wh.audit().read().orderBy("actdate").collect()]
    assert "failed" in states


def test_results_ignore_shuffle_partitions(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = S.sales_daily(sales.build_fact(spark, small)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = S.sales_daily(sales.build_fact(spark, small)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a) == sorted(b)
