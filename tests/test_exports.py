"""Export round trips: CSV records, JSON lines, Parquet types, split files, dated paths."""

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillflow.operators import export as E


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="tillflow-export-")


@pytest.fixture()
def dirty(spark):
    # made-up dirty text: delimiters, quotes, line breaks, NUL, emoji and padding
    return spark.createDataFrame([(1, "a,b", 'say "hi"'), (2, None, ""), (3, "  pad  ", "l1\r\nl2\x00😀")],
                                 "id long, a string, b string")


def test_csv_records_equal_written_files(spark, dirty, folder):
    E.export_csv(dirty.coalesce(1), f"{folder}/csv")
    written = "".join(open(f, encoding="utf-8", newline="").read() for f in sorted(glob.glob(f"{folder}/csv/part-*")))
    records = [r["line"] for r in E.csv_records(dirty.coalesce(1)).collect()]
    assert written == "".join(r + "\n" for r in records)
    assert records[0] == "id,a,b" and records[1] == '1,"a,b","say ""hi"""' and records[2] == '2,,""'
    back = spark.read.options(header="true", multiLine="true", **E.csv_options(reading=True)).schema(dirty.schema).csv(f"{folder}/csv")
    # Spark's CSV reader cannot tell "" from an empty field when NULL is written as an empty field
    def norm(rows):
        return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=lambda t: t[0])
    assert norm(back.collect()) == norm(dirty.collect())


def test_json_lines_sorted_keys_and_nulls(spark, folder):
    df = spark.createDataFrame([(None, "é", (1, None))], "z string, a string, s struct<y:int,b:string>")
    E.export_ndjson(df, f"{folder}/j")
    line = spark.read.text(f"{folder}/j").first()[0]
    assert line == '{"a":"é","s":{"b":null,"y":1},"z":null}'
    assert json.loads(line)["z"] is None


def test_parquet_widening(spark, folder):
    df = spark.sql("select cast(1 as int) i, cast(2.50 as decimal(18,2)) m, timestamp_ntz'2024-01-01 10:11:12.987' t")
    E.export_parquet(df, f"{folder}/p")
    back = spark.read.parquet(f"{folder}/p")
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["bigint", "double", "timestamp_ntz"]
    assert str(back.first()["t"]) == "2024-01-01 10:11:12"


def test_split_numbering_and_manifest(spark, folder):
    df = spark.range(1000).select(F.col("id"), F.lit("x" * 50).alias("pad")).repartition(4)
    files = E.export_split(df, f"{folder}/s", "csv", max_bytes=10_000, gzip=True)
    assert files and all(os.path.basename(f).startswith("export_") and f.endswith(".csv.gz") for f in files)
    m = E.manifest(spark, f"{folder}/s", "csv", df.schema).collect()
    assert sum(r["row_count"] for r in m) == 1000 and all(r["total_row_count"] == 1000 for r in m)
    assert all(0 < r["row_count"] <= 200 for r in m)


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_long_rows_that_stand_together_keep_files_near_the_limit(spark, folder, fmt):
    df = spark.range(0, 3000, 1, 5).select("id", F.repeat(F.lit("y"), F.when(F.col("id") < 300, 2000).otherwise(5).cast("int")).alias("pad"),
                                           F.lit(1.5).cast("decimal(18,2)").alias("money"), F.expr("timestamp_ntz'2024-01-01 10:00:00'").alias("t"))
    files = E.export_split(df, f"{folder}/long", fmt, max_bytes=50_000)
    rows, ids = {"csv": lambda f: spark.read.option("header", True).csv(f), "json": spark.read.json, "parquet": spark.read.parquet}[fmt], []
    for f in files:
        own = [int(r["id"]) for r in rows(f).select("id").collect()]
        assert own
        ids += own
        if fmt != "parquet":
            assert os.path.getsize(f.removeprefix("file:")) < 50_000 + 2_200
    assert ids == list(range(3000)) and len(files) >= 12


def test_an_empty_split_export_has_no_files(spark, folder):
    for fmt in ("csv", "json", "parquet"):
        path = f"{folder}/none_{fmt}"
        assert E.export_split(spark.createDataFrame([], "id long, a string"), path, fmt) == []
        assert E.manifest(spark, path, fmt).count() == 0


def test_dated_path_replace_rules(spark, folder):
    df = spark.createDataFrame([(1,)], "x int")
    path = E.export_dated(df, folder, "tax/daily/", "2023-10-01", "csv")
    assert path.endswith("tax/daily/2023-10-01.csv")
    with pytest.raises(FileExistsError):
        E.export_dated(df, folder, "tax/daily/", "2023-10-01", "csv")
    E.export_dated(spark.createDataFrame([(2,)], "x int"), folder, "tax/daily/", "2023-10-01", "csv", replace=True)
    assert E.read_dated_csv(spark, path, df.schema).collect()[0]["x"] == 2


def test_schema_file(spark, folder):
    df = spark.sql("select 1L a, timestamp_ntz'2024-01-01 00:00:00' t")
    E.write_schema_file(spark, f"{folder}/schema", df.schema)
    fields = json.loads(spark.read.text(f"{folder}/schema").first()[0])
    assert fields == [{"name": "a", "type": "INTEGER", "mode": "REQUIRED"},
                      {"name": "t", "type": "DATETIME", "mode": "NULLABLE"}]


def test_json_lines_keep_null_struct(spark, folder):
    df = spark.createDataFrame([(1, None), (2, (None, "x"))], "id int, m struct<k:int,note:string>")
    lines = sorted(r["line"] for r in E.json_lines(df).collect())
    assert lines == ['{"id":1,"m":null}', '{"id":2,"m":{"k":null,"note":"x"}}']
