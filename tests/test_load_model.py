"""Keyed loads against a plain-Python model, on generated targets and batches."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillflow.operators.load import load_insert_ignore, load_replace, load_upsert
from tillflow.operators.store import StoredTable

keys = st.integers(min_value=0, max_value=12)
texts = st.one_of(st.none(), st.sampled_from(["", "a", "b", "None", "x y"]))
days = st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)])
target_rows = st.dictionaries(keys, st.tuples(texts, texts, days), max_size=8)
batch_rows = st.dictionaries(keys, st.tuples(texts, days), min_size=1, max_size=8)

SCHEMA = "id long, a string, b string, d date"
BATCH = "id long, a string, d date"


def model(target, batch, mode):
    out = dict(target)
    for k, (a, d) in batch.items():
        if mode == "ignore":
            out.setdefault(k, (a, None, d))
        elif mode == "upsert":
            out[k] = (a, target[k][1] if k in target else None, d)
        else:
            out[k] = (a, None, d)
    return sorted((k, *v) for k, v in out.items())


def frames(spark, target, batch):
    t = spark.createDataFrame([(k, *v) for k, v in target.items()], SCHEMA)
    b = spark.createDataFrame([(k, *v) for k, v in batch.items()], BATCH)
    return t, b


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: t[0])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=target_rows, batch=batch_rows)
def test_pure_loads_match_model(spark, target, batch):
    t, b = frames(spark, target, batch)
    assert rows(load_upsert(t, b, ["id"])) == model(target, batch, "upsert")
    assert rows(load_replace(t, b, ["id"])) == model(target, batch, "replace")
    assert rows(load_insert_ignore(t, b, ["id"])) == model(target, batch, "ignore")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=target_rows, batch=batch_rows)
def test_stored_partitioned_upsert_matches_model(spark, target, batch):
    t, b = frames(spark, target, batch)
    table = StoredTable(spark, tempfile.mkdtemp(prefix="tillflow-model-") + "/t", t.schema, ["id"], ["d"])
    table.load(t, "upsert")
    table.load(b, "upsert")
    got = rows(table.read().select("id", "a", "b", "d"))
    assert got == model(target, batch, "upsert")
    table.load(b, "upsert")
    assert rows(table.read().select("id", "a", "b", "d")) == got


def test_upsert_repairs_a_key_that_a_broken_load_left_twice(spark):
    target = spark.createDataFrame([(1, "old", "kept"), (1, "new", "kept"), (2, "x", "y")], "id long, value string, other string")
    batch = spark.createDataFrame([(1, "new")], "id long, value string")
    assert sorted(map(tuple, load_upsert(target, batch, ["id"]).collect())) == [(1, "new", "kept"), (2, "x", "y")]
