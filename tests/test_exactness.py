"""Exact sums, strict JSON, NULL partitions and database statements on small made-up rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.scalars import json_object, tax_base_code
from tillflow.operators.export import rows_per_file
from tillflow.operators.load import REPLACE, UPSERT
from tillflow.operators.store import StoredTable
from tillflow.plans import documents as D
from tillflow.plans import sales as S
from tillflow.session import run_folder
from tillflow.sources.sql import merge_statements
from tillflow.streaming.streams import newest_headers


def test_gross_value_keeps_eight_decimals(spark):
    values = {"sales_value": "10", "mdr": "1.12345678", "hpp_product": "0", "hpp_addon": "0", "commission": "0"}
    row = {f.name: None for f in S.FACT_SCHEMA} | {S.FACT + k: Decimal(v) for k, v in values.items()}
    fact = spark.createDataFrame([row | {S.FACT + "is_refund": False}], S.FACT_SCHEMA)
    assert S.sales_daily(fact).first()[S.DAILY + "gross_value"] == Decimal("8.87654322")


def test_large_addon_quantities_count_exactly(spark):
    lines = spark.createDataFrame([(1, 7)], "id_transaction_detail long, transactions_id_transaction long")
    addons = spark.createDataFrame(
        [(1, Decimal("99999999.999"), Decimal("1.001"), Decimal("1000.01"))],
        "transaction_detail_id_transaction_detail long, transaction_addon_detail_quantity decimal(12,3), "
        "transaction_addon_detail_quantity_bahan decimal(12,3), transaction_addon_detail_harga_modal decimal(18,2)")
    assert S.addon_cost(lines, addons).first()["hpp_addon"] == Decimal("99999999.999") * Decimal("1.001") * Decimal("1000.01")


@pytest.mark.parametrize("text,code", [
    ('{"tax_base_type":3}', 3), ('\n{"tax_base_type":"3"} ', 3), ("{'tax_base_type':3}", 1), ('{"tax_base_type":3} junk', 1),
    ('{"tax_base_type":3},{"a":1}', 1), ('{"tax_base_type":3}],[{"a":1}', 1), ('{"tax_base_type":3}} junk', 1),
    ('[{"tax_base_type":3}]', 1), ('{"tax_base_type":2.5}', 1), ('{"tax_base_type":', 1), ("", 1), (None, 1), ("{}", 1)])
def test_tax_codes_come_from_strict_json(spark, text, code):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tax_base_code(F.col("t"))).first()[0] == code
    assert df.select(json_object(F.col("t")).isNotNull()).first()[0] == (code == 3 or text in ("{}", '{"tax_base_type":2.5}'))


def test_bad_dump_lines_are_quarantined(spark):
    good = ['{"_id":{"$oid":"a"},"name":"n","tags":["x",null],"created_at":{"$date":"2024-01-01T00:00:00Z"},"updated_at":null}',
            '{"_id":{"$oid":"b"},"tags":[],"meta":{"k":1,"note":"x"},"variants":[{"sku":"s","price":1.5}]}']
    bad = ['{"_id":{"$oid":5}}', '{"name":123}', '{"tags":[1]}', "{'name':'x'}", '{"name":"x"} more', '{"created_at":{"$date":"soon"}}',
           '{"variants":[{"sku":7}]}', '{"name":', "", "[]"]
    dump = spark.createDataFrame(list(enumerate(good + bad)), "line_no long, body string")
    docs, quarantine = D.parse_dump(dump)
    assert sorted(r.line_no for r in docs.collect()) == [0, 1]
    assert sorted(r.line_no for r in quarantine.collect()) == list(range(2, 2 + len(bad)))


def test_rows_without_a_partition_value_survive_loads(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType()), T.StructField("day", T.DateType())])
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    import datetime as dt
    day = dt.date(2024, 1, 2)
    table = StoredTable(spark, run_folder(spark, "test") + "/t", schema, ["id"], ["day"])
    table.load(rows((1, "a", None), (2, "b", None), (4, "d", day)), UPSERT)
    table.load(rows((3, "c", None)), UPSERT)
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 3, 4]
    table.load(rows((1, "moved", day)), UPSERT)
    assert sorted((r.id, r.v, r.day) for r in table.read().where("id in (1, 4)").collect()) == [(1, "moved", day), (4, "d", day)]
    assert table.read().count() == 4


def test_failed_overwrite_keeps_the_new_content(spark, monkeypatch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    table = StoredTable(spark, run_folder(spark, "test") + "/t", schema, ["id"])
    table.load(spark.createDataFrame([(1, "a")], schema), UPSERT)
    from pyspark.sql.readwriter import DataFrameWriter
    write = DataFrameWriter.parquet

    def fail(self, path, *args, **kw):
        if path == table.path:
            raise OSError("disk full")
        return write(self, path, *args, **kw)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail)
    with pytest.raises(RuntimeError) as e:
        table.load(spark.createDataFrame([(2, "b")], schema), UPSERT)
    kept = str(e.value).rsplit(" ", 1)[-1]
    assert sorted(r.id for r in spark.read.parquet(kept).collect()) == [1, 2]


def test_file_limits_count_bytes(spark):
    df = spark.createDataFrame([("\U0001f600" * 100,)] * 10, "t string")
    assert rows_per_file(df, "csv", 4100) <= 10


def test_merge_statements_name_the_right_columns():
    one = merge_statements("t", "s", ["id", "v"], ["id"], UPSERT)
    assert one == ["INSERT INTO t (id, v) SELECT id, v FROM s ON CONFLICT (id) DO UPDATE SET v = EXCLUDED.v"]
    assert merge_statements("t", "s", ["id", "v"], ["id"], REPLACE)[0] == "DELETE FROM t t USING s s WHERE t.id = s.id"
    assert merge_statements("t", "s", ["id", "v"], ["id"], REPLACE, "mysql") == ["REPLACE INTO t (id, v) SELECT id, v FROM s"]
    with pytest.raises(ValueError):
        merge_statements("t", "s", ["id"], ["id"], "append")


def test_the_last_version_of_a_header_wins_within_a_batch(spark):
    rows = spark.createDataFrame([(1, 5, "new"), (1, 4, "old"), (2, 1, "only")], "id_transaction long, updatedate int, v string")
    assert sorted(r.v for r in newest_headers(rows).collect()) == ["new", "only"]
