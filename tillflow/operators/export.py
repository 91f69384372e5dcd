"""File exports: CSV, JSON lines and Parquet, split files, dated paths and manifests.

Writers are Spark's own, so exports are written in parallel by the
executors.  Record text for CSV comes from ``to_csv`` with the writer's
options, which is the same encoder the CSV writer uses.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.cleanse import render_schema_json
from tillflow.functions.scalars import instant_to_wall
from tillflow.session import run_folder
from tillflow.sources.tables import path_exists

MIME = {"csv": "text/csv", "json": "application/json", "parquet": "application/octet-stream"}
EXT = {"csv": "csv", "json": "json", "parquet": "parquet"}


def csv_options(sep: str = ",", null_marker: str = "", reading: bool = False) -> dict[str, str]:
    """CSV options that keep dirty text intact: RFC-4180 quoting, no trimming.

    Written, an empty string is ``""`` and NULL is ``null_marker``; read back
    with ``reading=True``, ``""`` gives the empty string again.
    """
    opts = {"sep": sep, "quote": '"', "escape": '"', "nullValue": null_marker,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}
    if not reading:
        opts["emptyValue"] = '""'
    return opts


def csv_records(df: DataFrame, sep: str = ",", null_marker: str = "", header: bool = True) -> DataFrame:
    """The CSV records of ``df`` as text rows (header first when asked), without line ends."""
    opts = csv_options(sep, null_marker)
    body = df.select(F.to_csv(F.struct(*df.columns), opts).alias("line"))
    if not header:
        return body
    spark = df.sparkSession
    head = spark.createDataFrame([(sep.join(df.columns),)], "line string")
    return head.unionByName(body)


def export_csv(df: DataFrame, path: str, sep: str = ",", null_marker: str = "", header: bool = True,
               mode: str = "errorifexists", compression: str | None = None) -> None:
    """Write CSV files with a header line, keeping dirty text intact."""
    w = df.write.mode(mode).options(header=str(header).lower(), **csv_options(sep, null_marker))
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def _sorted_value(c: Column, t: T.DataType, zone: str) -> Column:
    """Re-shape a value so every struct lists its fields in sorted order; instants as UTC text."""
    if isinstance(t, T.StructType):
        shaped = F.struct(*[_sorted_value(c.getField(f.name), f.dataType, zone).alias(f.name)
                            for f in sorted(t.fields, key=lambda f: f.name)])
        return F.when(c.isNotNull(), shaped)
    if isinstance(t, T.ArrayType):
        return F.transform(c, lambda x: _sorted_value(x, t.elementType, zone))
    if isinstance(t, T.TimestampType):
        return F.date_format(instant_to_wall(c, zone), "yyyy-MM-dd HH:mm:ss")
    if isinstance(t, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c


def json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row: keys sorted at every level, NULLs kept as null, Unicode unescaped."""
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    shaped = F.struct(*[_sorted_value(F.col(f.name), f.dataType, zone).alias(f.name)
                        for f in sorted(df.schema.fields, key=lambda f: f.name)])
    return df.select(F.to_json(shaped, {"ignoreNullFields": "false"}).alias("line"))


def export_ndjson(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """Write UTF-8 JSON-lines files (sorted keys, nulls kept)."""
    w = json_lines(df).write.mode(mode).option("lineSep", "\n")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def widen_for_parquet(df: DataFrame) -> DataFrame:
    """64-bit integers, doubles for decimals, timestamps cut to whole seconds."""
    cols = []
    for f in df.schema.fields:
        c, t = F.col(f.name), f.dataType
        if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType)):
            c = c.cast("long")
        elif isinstance(t, T.DecimalType):
            c = c.cast("double")
        elif isinstance(t, T.TimestampNTZType):
            c = F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c))
        elif isinstance(t, T.TimestampType):
            c = F.date_trunc("second", c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet files with widened types."""
    widen_for_parquet(df).write.mode(mode).parquet(path)


def _encoded_length(df: DataFrame, fmt: str) -> Column:
    if fmt == "csv":
        return F.octet_length(F.to_csv(F.struct(*df.columns), csv_options())) + 1
    return F.octet_length(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})) + 1


def _with_running_bytes(rows: DataFrame, size: Column) -> DataFrame:
    """Add the task (``_part``) that computes a row, and the bytes of the task's rows before it (``_start``) and with it (``_end``)."""
    sized = rows.select("*", F.lit(0).alias("_part"), F.lit(0).cast("long").alias("_start"), size.cast("long").alias("_end"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column("_end")
            ends = pc.add(pc.cumulative_sum(sizes), before)
            own = {"_part": pa.array([part] * len(batch), pa.int32()), "_start": pc.subtract(ends, sizes), "_end": ends}
            before = ends[-1].as_py() if len(batch) else before
            yield pa.RecordBatch.from_arrays([own.get(n, batch.column(n)) for n in batch.schema.names], batch.schema.names)

    return sized.mapInArrow(add_up, sized.schema)


def rows_per_file(df: DataFrame, fmt: str, max_bytes: int) -> int:
    """Rows that fit a byte limit, from the mean encoded row size (one aggregate pass)."""
    mean = df.agg(F.avg(_encoded_length(df, fmt))).first()[0]
    if not mean:
        return 1
    return max(1, int(max_bytes // mean))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files below an export folder, sorted by name (metadata files skipped)."""
    fs, jpath = _fs(spark, path)
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return sorted(out)


def export_split(df: DataFrame, path: str, fmt: str = "csv", max_bytes: int = 1_900_000_000,
                 gzip: bool = False, prefix: str = "export") -> list[str]:
    """Write numbered files that start anew every ``max_bytes``, and return them; there are no empty files.

    The limit counts the encoded rows before compression (for Parquet, their size as JSON).  A running total over all
    rows decides which file a row goes to, so long rows that stand together don't make a file larger: it exceeds the
    limit by less than one row.  Rows keep their order, and the query runs once, into a staged copy.
    """
    spark = df.sparkSession
    rows = widen_for_parquet(df) if fmt == "parquet" else json_lines(df) if fmt == "json" else df
    size = F.octet_length("line") + 1 if fmt == "json" else _encoded_length(rows, fmt)
    staged = f"{run_folder(spark, 'split_export')}/rows"
    fs, folder = _fs(spark, staged)
    try:
        sized = _with_running_bytes(rows, size)
        sized.write.parquet(staged)
        sized = spark.read.schema(sized.schema).parquet(staged)
        earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        parts = sized.groupBy("_part").agg(F.max("_end").alias("bytes"))  # one row for each task of the query
        bases = parts.select("_part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_base"))
        files = (parts.agg(F.sum("bytes")).first()[0] or 0) // max_bytes + 1
        start = F.col("_base") + F.col("_start")
        placed = sized.join(F.broadcast(bases), "_part").withColumn("_start", start)
        file = F.call_function("div", F.col("_start"), F.lit(max_bytes)).cast("int")
        w = (placed.repartitionById(files, file).sortWithinPartitions("_start").select(*rows.columns)
             .write.mode("errorifexists").option("mapreduce.output.basename", f"{prefix}_file")
             .option("compression", "snappy" if fmt == "parquet" else "gzip" if gzip else "none"))
        if fmt == "csv":
            w.options(header="true", **csv_options()).csv(path)
        elif fmt == "json":
            w.text(path)
        else:
            w.parquet(path)
    finally:
        fs.delete(folder, True)
    written = data_files(spark, path)
    if len(written) == 1 and _reader(spark, fmt, None)(written).isEmpty():
        fs, file_path = _fs(spark, written[0])
        fs.delete(file_path, False)  # of an empty export Spark writes one file
        return []
    return written


def _reader(spark: SparkSession, fmt: str, schema: T.StructType | None):
    if fmt == "csv":
        r = spark.read.options(header="true", multiLine="true", **csv_options(reading=True))
        return (r.schema(schema) if schema is not None else r).csv
    if fmt == "json":
        return spark.read.text
    return lambda files: spark.read.parquet(*files)


def _file_counts(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None) -> DataFrame:
    """Rows per data file of an export folder, in one distributed pass."""
    string_schema = None
    if fmt == "csv" and schema is not None:
        string_schema = T.StructType([T.StructField(c.name, T.StringType()) for c in schema.fields])
    files = data_files(spark, path)
    if not files:
        return spark.createDataFrame([], "file_name string, row_count long")
    rows = _reader(spark, fmt, string_schema)(files)
    return (rows.select(F.col("_metadata.file_name").alias("file_name"))
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count")))


def manifest(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Name, MIME type and row count per export file, with totals over the export."""
    per_file = _file_counts(spark, path, fmt, schema)
    everything = Window.partitionBy()
    return (per_file.withColumn("mime_type", F.lit(MIME[fmt]))
            .withColumn("total_row_count", F.sum("row_count").over(everything))
            .withColumn("total_files", F.count(F.lit(1)).over(everything))
            .select("file_name", "mime_type", "row_count", "total_row_count", "total_files"))


def write_schema_file(spark: SparkSession, folder: str, schema: T.StructType, user_schema: list | None = None) -> str:
    """Write the export's schema (name, type, mode per column) as one JSON file; returns its folder."""
    text = json.dumps(user_schema) if user_schema is not None else render_schema_json(schema)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(folder)
    return folder


def dated_path(base: str, key: str, run_date, fmt: str) -> str:
    """``base/key`` + run date + format extension, e.g. ``tax/daily/2023-10-01.csv``."""
    d = dt.date.fromisoformat(str(run_date))
    return f"{base.rstrip('/')}/{key}{d.isoformat()}.{EXT[fmt]}"


def export_dated(df: DataFrame, base: str, key: str, run_date, fmt: str = "csv", replace: bool = False) -> str:
    """Write a run's result to its dated path; an existing path fails unless ``replace`` is set."""
    path = dated_path(base, key, run_date, fmt)
    if not replace and path_exists(df.sparkSession, path):
        raise FileExistsError(f"{path} exists; pass replace=True to overwrite it")
    mode = "overwrite" if replace else "errorifexists"
    if fmt == "csv":
        export_csv(df, path, mode=mode)
    elif fmt == "json":
        export_ndjson(df, path, mode=mode)
    else:
        export_parquet(df, path, mode=mode)
    return path


def read_dated_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with a declared schema."""
    return spark.read.options(header="true", multiLine="true", **csv_options(reading=True)).schema(schema).csv(path)
