"""Jobs without reference SQL, checked against brute-force Python on small inputs."""

import csv
import io
import json

import pytest
from pyspark.sql import functions as F

from tillflow.jobs import documents, exports, quality, reports
from tillflow.plans import quality as Q
from tillflow.schemas import POS_TRANSACTION


def chains(rows):
    """Follow parent receipts in plain Python."""
    by_nota = {}
    for r in sorted(rows, key=lambda r: r["id_transaction"]):
        if r["transaction_no_nota"] is not None:
            by_nota.setdefault(r["transaction_no_nota"], r)
    out = {}
    for r in rows:
        parent = r["transaction_no_nota_parent"]
        if parent is None or parent == "":
            continue
        seen = {r["transaction_no_nota"]} - {None}
        cur, nxt, depth = r["transaction_no_nota"], parent, 0
        while True:
            if nxt is None or nxt == "" or nxt in seen:
                out[r["id_transaction"]] = (cur, depth)
                break
            hit = by_nota.get(nxt)
            if hit is None:
                out[r["id_transaction"]] = (nxt, depth + 1)
                break
            seen.add(nxt)
            cur, nxt, depth = nxt, hit["transaction_no_nota_parent"], depth + 1
    return out


def test_split_bill_roots_on_made_up_chains(spark):
    # made-up receipts: a chain of three, a loop, a self-loop, an unknown parent, a duplicated receipt
    cases = [(1, "A", None), (2, "B", "A"), (3, "C", "B"), (4, "X", "Y"), (5, "Y", "X"), (6, "S", "S"),
             (7, "Q", "nobody"), (8, "D", "A "), (9, "A", "Z"), (10, "E", "")]
    rows = [dict(zip(["id_transaction", "transaction_no_nota", "transaction_no_nota_parent"], c)) for c in cases]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in POS_TRANSACTION.fields) for r in rows], POS_TRANSACTION)
    got = {r["id_transaction"]: (r["root_no_nota"], r["depth"]) for r in Q.split_bill_roots(df).collect()}
    assert got == chains(rows)
    assert got[3] == ("A", 2) and got[6] == ("S", 0) and got[7] == ("nobody", 1) and got[9] == ("Z", 1)


def test_split_bill_roots_on_data(spark, small):
    rows = [r.asDict() for r in spark.read.parquet(f"{small}/pos_transaction.parquet")
            .select("id_transaction", "transaction_no_nota", "transaction_no_nota_parent").collect()]
    got = {r["id_transaction"]: (r["root_no_nota"], r["depth"]) for r in quality.split_bill_roots(spark, small).collect()}
    assert got == chains(rows)


@pytest.mark.parametrize("job,key,value,exact,tol", [
    ("approx_distinct_cashiers", ["m_user_id_user", "year", "month"], "cashiers",
     lambda h: h.groupBy("m_user_id_user", F.year("transaction_tgl").alias("year"), F.month("transaction_tgl").alias("month"))
     .agg(F.countDistinct("transaction_id_kasir_bayar").alias("exact")), 0.05),
    ("approx_active_outlets", ["date"], "outlets",
     lambda h: h.groupBy(F.to_date("transaction_tgl").alias("date"))
     .agg(F.countDistinct("m_user_id_user", "m_cabang_id_cabang").alias("exact")), 0.02),
])
def test_approx_counts_within_bound(spark, data_root, job, key, value, exact, tol):
    data = f"{data_root}/sf0.01"
    h = spark.read.parquet(f"{data}/pos_transaction.parquet").where(
        (F.col("status") == "1") & F.col("transaction_purpose").isin("5", "9"))
    joined = getattr(reports, job)(spark, data).join(exact(h), key, "full_outer")
    bad = joined.where(F.abs(F.col(value) - F.col("exact")) > F.greatest(F.lit(1.0), F.col("exact") * tol))
    assert bad.isEmpty() and joined.where(F.col(value).isNull() | F.col("exact").isNull()).isEmpty()


def test_basket_quantiles_rank_bound(spark, small):
    from tillflow.jobs import sales
    fact = sales.build_fact(spark, small).where(~F.col("raw_mart_sales_dashboard_is_refund"))
    values = {}
    for r in fact.select("m_user_id_user", "raw_mart_sales_dashboard_sales_value").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in reports.approx_basket_quantiles(spark, small).collect():
        xs = sorted(values[r["m_user_id_user"]])
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_document_latest_keeps_greatest_version(spark, small):
    raw = spark.read.parquet(f"{small}/item_documents.parquet")
    want = raw.groupBy("_id").agg(F.max("updated_at").alias("updated_at"))
    got = documents.document_latest(spark, small).select("_id", "updated_at")
    assert got.count() == raw.select("_id").distinct().count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_nested_to_json_parses_back(spark, small):
    raw = {r["_id"]: r for r in spark.read.parquet(f"{small}/item_documents.parquet").collect()}
    for r in documents.nested_to_json(spark, small).collect():
        src = raw[r["_id"]]
        assert (json.loads(r["tags_json"]) if r["tags_json"] is not None else None) == src["tags"]
        if src["meta"] is not None:
            assert json.loads(r["meta_json"]) == src["meta"].asDict()
        if src["variants"] is not None:
            assert json.loads(r["variants_json"]) == [v.asDict() if v is not None else None for v in src["variants"]]


def test_export_csv_records_parse_back(spark, small):
    records = [r["line"] for r in exports.export_csv(spark, small).collect()]
    parsed = list(csv.reader(io.StringIO("".join(x + "\n" for x in records), newline="")))
    assert parsed[0] == exports.CSV_COLUMNS
    src = {r[0]: r for r in spark.read.parquet(f"{small}/pos_transaction.parquet").select(*exports.CSV_COLUMNS).collect()}
    assert len(parsed) - 1 == len(src)
    for rec in parsed[1:]:
        r = src[int(rec[0])]
        assert rec[1] == (r[1] if r[1] is not None else "") and rec[3] == (r[3] if r[3] is not None else "")
        assert rec[2] == f"{r[2]:.2f}"


def test_export_ndjson_lines(spark, small):
    lines = [r["line"] for r in exports.export_ndjson(spark, small).collect()]
    assert len(lines) == spark.read.parquet(f"{small}/item_documents.parquet").count()
    for line in lines:
        obj = json.loads(line)
        assert list(obj) == sorted(obj) and len(obj) == 9


def _valid_document(text):
    """The dump rule in plain Python: one JSON object whose known fields have the right JSON types."""
    try:
        doc = json.loads(text)
    except ValueError:
        return False
    if not isinstance(doc, dict):
        return False

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)

    def wrapped(v, key):
        return isinstance(v, dict) and isinstance(v.get(key), str)

    checks = {
        "_id": lambda v: wrapped(v, "$oid"), "merchant_id": is_int, "name": lambda v: isinstance(v, str),
        "has_active_status": lambda v: isinstance(v, bool), "created_at": lambda v: wrapped(v, "$date"),
        "updated_at": lambda v: wrapped(v, "$date"),
        "tags": lambda v: isinstance(v, list) and all(x is None or isinstance(x, str) for x in v),
        "variants": lambda v: isinstance(v, list) and all(
            x is None or (isinstance(x, dict) and (x.get("sku") is None or isinstance(x.get("sku"), str))
                          and (x.get("price") is None or isinstance(x.get("price"), (int, float)))) for x in v),
        "meta": lambda v: isinstance(v, dict) and (v.get("k") is None or is_int(v.get("k")))
        and (v.get("note") is None or isinstance(v.get("note"), str)),
    }
    return all(doc.get(k) is None or ok(doc[k]) for k, ok in checks.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_dump_split(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    lines = spark.read.parquet(f"{data}/item_dump.parquet").collect()
    want = {r["line_no"] for r in lines if _valid_document(r["body"])}
    got = {r["line_no"] for r in documents.read_document_dump(spark, data).collect()}
    assert got == want


def test_field_census_brute_force(spark, small):
    counts = {}
    for r in spark.read.parquet(f"{small}/item_dump.parquet").collect():
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(doc, dict):
            for k, v in doc.items():
                docs, nulls = counts.get(k, (0, 0))
                counts[k] = (docs + 1, nulls + (v is None))
    got = {r["field"]: (r["docs"], r["null_docs"]) for r in documents.document_field_census(spark, small).collect()}
    assert got == counts


def test_document_upsert_json_fields(spark, small):
    raw = {}
    for r in spark.read.parquet(f"{small}/item_documents.parquet").collect():
        raw.setdefault(r["_id"], []).append(r)
    for row in documents.document_upsert(spark, small).collect():
        versions = raw[row["id"]]
        best = max(versions, key=lambda v: (v["updated_at"] is not None, v["updated_at"] or 0))
        assert (json.loads(row["tags"]) if row["tags"] is not None else None) == best["tags"]
        assert (json.loads(row["meta"]) if row["meta"] is not None else None) == (
            best["meta"].asDict() if best["meta"] is not None else None)
        assert row["merchant_id"] == best["merchant_id"]


def test_table_export_manifest_counts_every_row(spark, small):
    m = exports.table_export(spark, small, max_bytes=64 * 1024).collect()
    valid = spark.read.parquet(f"{small}/pos_transaction.parquet").where(F.col("status") == "1").count()
    assert sum(r["row_count"] for r in m) == valid and all(r["total_files"] == len(m) for r in m)
    assert all(r["mime_type"] == "application/json" for r in m) and len(m) > 1


def test_export_parquet_types_and_rows(spark, small):
    out = exports.export_parquet(spark, small)
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types["is_default"] == "bigint" and types["price_delta"] == "double" and types["sort_order"] == "double"
    assert out.count() == spark.read.parquet(f"{small}/m_item_attribute.parquet").count()
    fraction = F.date_format("created_at", "SSSSSS")
    assert out.where(F.col("created_at").isNotNull() & (fraction != "000000")).isEmpty()


def test_load_audit_row(spark, small):
    from tillflow.jobs import sales
    row = sales.load_audit(spark, small).collect()
    assert len(row) == 1
    r = row[0]
    batch = sales.sales_fact_run(spark, small).count()
    assert (r["task_id"], str(r["run_date"]), r["state"], r["num_row"]) == ("sales_fact", "2023-10-01", "success", batch)
    assert r["duration_ms"] >= 0
