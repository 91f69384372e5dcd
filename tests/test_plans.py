"""Plan checks: filters reach the scan, periods prune partitions, no Python UDF or Cartesian product."""

import pytest
from pyspark.sql import functions as F

from tillflow.jobs import documents, reports, sales, tax
from tillflow.operators import relational
from tillflow.plans import sales as S
from tillflow.sources.tables import Sources, read_mart_period
from tillflow.streaming.streams import batch_headers, newest_headers
from tillflow.warehouse import Warehouse


def plan(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("build", [
    lambda spark, d: sales.build_fact(spark, d),
    lambda spark, d: tax.build_fact(spark, d),
    lambda spark, d: reports.product_sales(spark, d),
    lambda spark, d: reports.outlet_top_sales(spark, d),
    lambda spark, d: reports.outlet_day_gaps(spark, d),
    lambda spark, d: documents.field_type_census(spark, d),
])
def test_no_python_or_cartesian(spark, small, build):
    text = plan(build(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_header_filter_is_pushed_to_scan(spark, small):
    text = plan(sales.build_fact(spark, small))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,1), In(transaction_purpose, [5,9])" in text


def test_daily_run_window_is_pushed(spark, small):
    text = plan(sales.build_fact(spark, small, start="2023-10-01 00:00:00", end="2023-10-02 00:00:00"))
    assert "GreaterThanOrEqual(transaction_tgl,2023-10-01T00:00)" in text
    assert "LessThanOrEqual(transaction_tgl,2023-10-02T00:00)" in text
    # the children are narrowed to the run's id range before the semi join
    assert "GreaterThanOrEqual(transactions_id_transaction," in text


def test_mart_period_prunes_partitions(spark, small):
    wh = Warehouse.fresh(spark, "plan_check")
    sales.sales_daily(spark, small, wh)
    df = read_mart_period(spark, wh.path("sales_daily"), S.DAILY_SCHEMA, S.DAILY + "date", "2024-03-01", "2024-03-31")
    text = plan(df)
    line = next(x for x in text.splitlines() if "PartitionFilters:" in x)
    assert "mart_sales_dashboard_daily_date" in line and ">=" in line and "<=" in line
    df.collect()
    scanned = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in scanned


def test_top_k_uses_group_limit(spark, small):
    assert "WindowGroupLimit" in plan(reports.top_products_per_merchant(spark, small))


def test_growing_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    sales, lines = relational.dealt_by_key((spark.range(100), "id"), (spark.range(500), "id"))
    assert sales.rdd.getNumPartitions() == lines.rdd.getNumPartitions() == 50


def test_headers_of_a_batch_are_found_once(spark, small):
    headers = batch_headers(Sources(spark, small).pos_transaction)
    assert "Exchange" not in headers._jdf.queryExecution().executedPlan().toString()


def test_headers_that_arrive_once_are_not_shuffled(spark, small):
    headers = Sources(spark, small).pos_transaction.limit(50).localCheckpoint()
    assert "Exchange" not in plan(newest_headers(headers))
    older = headers.limit(5).withColumn("updatedate", F.expr("updatedate - interval 1 day"))
    assert sorted(map(str, newest_headers(headers.union(older)).collect())) == sorted(map(str, headers.collect()))


def test_child_tables_of_one_merchant_are_matched_without_sorting(spark, small):
    text = sales.sales_fact_merchant(spark, small)._jdf.queryExecution().executedPlan().toString()
    matches = [line for line in text.splitlines() if "LeftSemi" in line]
    assert matches and all("ShuffledHashJoin" in line for line in matches)
