"""Keyed load semantics, on DataFrames and on stored Parquet tables."""

import tempfile
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.operators.load import KeyRuleError, load_append, load_insert_ignore, load_replace, load_upsert
from tillflow.operators.store import StoredTable

TARGET = "id long, a string, b string"


@pytest.fixture()
def target(spark):
    return spark.createDataFrame([(1, "x", "keep")], TARGET)


@pytest.fixture()
def batch(spark):
    return spark.createDataFrame([(1, None), (2, "y")], "id long, a string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def test_append_keeps_both(target, batch):
    assert rows(load_append(target, batch)) == [(1, None, None), (1, "x", "keep"), (2, "y", None)]


def test_insert_ignore_existing_wins(target, batch):
    assert rows(load_insert_ignore(target, batch, ["id"])) == [(1, "x", "keep"), (2, "y", None)]


def test_upsert_null_overwrites_and_unsupplied_kept(target, batch):
    assert rows(load_upsert(target, batch, ["id"])) == [(1, None, "keep"), (2, "y", None)]


def test_replace_drops_unsupplied(target, batch):
    assert rows(load_replace(target, batch, ["id"])) == [(1, None, None), (2, "y", None)]


def _table(spark, partitioned=False):
    schema = spark.createDataFrame([], "id long, a string, d date").schema
    path = tempfile.mkdtemp(prefix="tillflow-test-") + "/t"
    return StoredTable(spark, path, schema, keys=["id"], partition_cols=["d"] if partitioned else None)


@pytest.mark.parametrize("partitioned", [False, True])
def test_stored_upsert_is_idempotent(spark, partitioned):
    t = _table(spark, partitioned)
    day = dt.date(2024, 1, 1)
    t.load(spark.createDataFrame([(1, "a", day), (2, "b", day)], t.schema), "upsert")
    batch = spark.createDataFrame([(2, "B", day), (3, "c", day)], t.schema)
    t.load(batch, "upsert")
    once = rows(t.read())
    t.load(batch, "upsert")
    assert rows(t.read()) == once == [(1, "a", day), (2, "B", day), (3, "c", day)]


@pytest.mark.parametrize("partitioned", [False, True])
def test_empty_batch_leaves_target(spark, partitioned):
    t = _table(spark, partitioned)
    day = dt.date(2024, 1, 1)
    t.load(spark.createDataFrame([(1, "a", day)], t.schema), "upsert")
    assert t.load(spark.createDataFrame([], t.schema), "replace") == 0
    assert rows(t.read()) == [(1, "a", day)]


def test_empty_batch_creates_nothing(spark):
    t = _table(spark, True)
    assert t.load(spark.createDataFrame([], t.schema), "upsert") == 0
    assert not t.exists()


def test_key_moving_partition_leaves_old_one(spark):
    t = _table(spark, True)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    t.load(spark.createDataFrame([(1, "a", d1), (2, "b", d1)], t.schema), "upsert")
    t.load(spark.createDataFrame([(1, "a", d2)], t.schema), "upsert")
    assert rows(t.read()) == [(1, "a", d2), (2, "b", d1)]
    t.load(spark.createDataFrame([(2, "b", d2)], t.schema), "upsert")
    assert rows(t.read()) == [(1, "a", d2), (2, "b", d2)]
    assert t.read().where(F.col("d") == d1).isEmpty()


def test_repeated_key_is_rejected(spark):
    t = _table(spark)
    with pytest.raises(KeyRuleError):
        t.load(spark.createDataFrame([(1, "a", None), (1, "b", None)], t.schema), "upsert")


def test_null_key_is_rejected(spark):
    t = _table(spark)
    with pytest.raises(KeyRuleError):
        t.load(spark.createDataFrame([(None, "a", None)], t.schema), "upsert")


def test_repeats_resolved_by_order_column(spark):
    t = _table(spark)
    batch = spark.createDataFrame([(1, "old", dt.date(2024, 1, 1)), (1, "new", dt.date(2024, 1, 2))], t.schema)
    t.load(batch, "replace", order=[F.col("d")])
    assert rows(t.read()) == [(1, "new", dt.date(2024, 1, 2))]


def test_partition_overwrite_touches_only_given_dates(spark):
    t = _table(spark, True)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    t.overwrite_partitions(spark.createDataFrame([(1, "a", d1), (2, "b", d2)], t.schema))
    t.overwrite_partitions(spark.createDataFrame([(3, "c", d2)], t.schema), touched=[(d2,)])
    assert rows(t.read()) == [(1, "a", d1), (3, "c", d2)]
    t.overwrite_partitions(spark.createDataFrame([], t.schema), touched=[(d1,)])
    assert rows(t.read()) == [(3, "c", d2)]


def test_derived_partitions_rebuild_only_touched(spark):
    import os
    from tillflow.operators.store import DerivedPartitions
    from pyspark.sql import types as T
    schema = spark.createDataFrame([], "id long, a string").schema
    path = tempfile.mkdtemp(prefix="tillflow-derived-") + "/t"
    bucket = (F.pmod(F.col("id"), F.lit(4)).cast("int"), T.IntegerType())
    table = DerivedPartitions(spark, path, schema, ["id"], {"b": bucket})
    table.load(spark.createDataFrame([(i, "x") for i in range(8)], schema), "upsert")
    before = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("b=")}
    table.load(spark.createDataFrame([(5, "y")], schema), "upsert")
    after = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("b=")}
    assert [d for d in before if before[d] != after[d]] == ["b=1"]
    assert rows(table.read()) == [(i, "y" if i == 5 else "x") for i in range(8)]
    assert table.read().columns == ["id", "a"]


def test_new_keys_leave_stored_files_alone(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.IntegerType())])
    t = StoredTable(spark, str(tmp_path / "t"), schema, ["id"], ["day"])
    t.load(spark.createDataFrame([(1, 1), (2, 2)], schema), "upsert")
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "t").rglob("*.parquet")}
    t.load(spark.createDataFrame([(3, 1), (4, 3)], schema), "upsert")
    assert all(f.exists() and f.stat().st_mtime_ns == at for f, at in before.items())
    assert sorted(t.last_touched) == [(1,), (3,)]
    t.load(spark.createDataFrame([(1, 3), (5, 1)], schema), "upsert")  # 1 moves to another partition
    assert sorted(map(tuple, t.read().collect())) == [(1, 3), (2, 2), (3, 1), (4, 3), (5, 1)]


def test_keys_are_not_gathered_on_the_driver(spark):
    rows = spark.createDataFrame([(1, "a")], "id long, v string")
    plan = load_upsert(rows, rows.select("id"), ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
