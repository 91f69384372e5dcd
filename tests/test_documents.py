"""Document dumps, latest versions and keyed document rows."""

import datetime as dt

from pyspark.sql import functions as F

from tillflow.plans import documents as D
from tillflow.schemas import ITEM_DOCUMENTS


def test_dump_quarantines_bad_lines(spark):
    # made-up export lines: good, wrong field type, truncated, blank, not an object
    lines = [(1, '{"_id": {"$oid": "a1"}, "merchant_id": 7, "created_at": {"$date": "2024-03-02T01:00:00.000Z"}, "x": 1}'),
             (2, '{"_id": {"$oid": "a2"}, "merchant_id": "7"}'), (3, '{"_id": {"$oid": "a3"'), (4, ""), (5, "[1]"),
             (6, '{"_id": {"$oid": "a1"}, "merchant_id": 7, "updated_at": null, "tags": ["k", null]}')]
    docs, bad = D.parse_dump(spark.createDataFrame(lines, "line_no long, body string"))
    assert sorted(r["line_no"] for r in docs.collect()) == [1, 6]
    assert sorted(r["line_no"] for r in bad.collect()) == [2, 3, 4, 5]
    first = docs.where(F.col("line_no") == 1).first()
    assert first["_id"] == "a1" and first["merchant_id"] == 7
    assert first["created_at"] == dt.datetime(2024, 3, 2, 1, 0)


def test_field_census_counts_nulls(spark):
    lines = [(1, '{"a": 1, "b": null}'), (2, '{"a": null}'), (3, "oops"), (4, '{"A": 2}')]
    got = {r["field"]: (r["docs"], r["null_docs"]) for r in D.field_census(spark.createDataFrame(lines, "line_no long, body string")).collect()}
    assert got == {"a": (2, 1), "b": (1, 1), "A": (1, 0)}


def _doc(i, updated, name="n"):
    return (i, 1, name, None, dt.datetime(2024, 3, 1, 12), updated, [], [], None)


def test_latest_version_wins_and_null_is_lowest(spark):
    docs = spark.createDataFrame([_doc("a", None, "old"), _doc("a", dt.datetime(2024, 3, 5), "new"),
                                  _doc("b", None, "only")], ITEM_DOCUMENTS)
    got = {r["_id"]: r["name"] for r in D.latest_documents(docs).collect()}
    assert got == {"a": "new", "b": "only"}


def test_upsert_rows_local_text_and_json(spark):
    docs = spark.createDataFrame([("a", 1, "None", True, dt.datetime(2024, 3, 1, 20, 0), None, ["t", None],
                                   [("s", None)], (None, "it's"))], ITEM_DOCUMENTS)
    row = D.upsert_rows(docs, "UTC").first()
    assert row["name"] is None and row["created_at"] == "2024-03-02 03:00:00+07:00" and row["updated_at"] is None
    assert row["tags"] == '["t",null]' and row["variants"] == '[{"sku":"s","price":null}]'
    assert row["meta"] == '{"k":null,"note":"it\'s"}'


def test_document_loads_are_idempotent(spark, small):
    from tillflow.jobs import documents
    from tillflow.warehouse import Warehouse
    for job in (documents.document_upsert, documents.document_bulk_load):
        wh = Warehouse.fresh(spark, "doc_rerun")
        first = job(spark, small, wh).collect()
        second = job(spark, small, wh).collect()
        assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
        ids = [r["id"] for r in second]
        assert len(ids) == len(set(ids))


def test_document_upsert_window_and_nulls(spark, small):
    from tillflow.jobs import documents
    rows = documents.document_upsert(spark, small).collect()
    raw = spark.read.parquet(f"{small}/item_documents.parquet")
    lo, hi = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    changed = {r["_id"] for r in raw.collect()
               if any(t is not None and lo <= t.replace(tzinfo=None) <= hi for t in (r["created_at"], r["updated_at"]))}
    assert {r["id"] for r in rows} == changed
    assert all(r["name"] not in ("None", "nan", "") for r in rows)
    assert all(r["created_at"] is None or r["created_at"].endswith("+07:00") for r in rows)


def test_exported_json_lines_read_back(spark, small, tmp_path):
    from tillflow.operators.export import export_ndjson
    from tillflow.sources.documents import read_documents
    raw = spark.read.parquet(f"{small}/item_documents.parquet")
    export_ndjson(raw, str(tmp_path / "docs"))
    with open(tmp_path / "docs" / "extra.json", "w", encoding="utf-8") as f:
        f.write('{"_id": "bad", "merchant_id": "not a number"}\n')  # made-up bad line
    docs, bad = read_documents(spark, str(tmp_path / "docs"), ITEM_DOCUMENTS, timestamp_format="yyyy-MM-dd HH:mm:ss")
    assert bad.count() == 1 and docs.count() == raw.count()
    cut = [F.col(c) for c in ["_id", "merchant_id", "name", "has_active_status", "tags", "variants", "meta"]]
    secs = [F.date_trunc("second", F.col(c)).alias(c) for c in ["created_at", "updated_at"]]
    want = raw.select(*cut, *secs)
    got = docs.select(*cut, *[F.col(c) for c in ["created_at", "updated_at"]])
    assert want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()
