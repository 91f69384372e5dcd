"""Stored Parquet tables with keyed loads and partition replacement.

Plain Parquet has no MERGE, and a job must not overwrite files it is still
reading.  Every load therefore stages first and publishes second:

1. the batch is written once to a staging folder (its row count is observed
   during that write, and later steps read the staged copy, which also cuts
   lineage so a lost executor does not recompute the extract);
2. for a partitioned target, only the partitions the batch touches are
   rebuilt: the batch's own partitions plus those where the target holds one
   of the batch's keys (so a key that moved date leaves its old partition);
3. the rebuilt partitions are published with a dynamic partition overwrite;
   untouched partitions are never read or written.  A batch of new keys only
   is appended, so a growing table is not rewritten for each arrival.

An empty batch leaves the target untouched.  One writer per table is assumed.
Staging folders are created by the load itself and removed when it ends.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.operators.load import APPEND, apply_mode, check_keys
from tillflow.sources.tables import path_exists, read_stored

#: Folder value of rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created during the current load."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise IOError(f"could not publish {src} to {dst}")


def _write(df: DataFrame, path: str, partition_cols: list[str] | None, mode: str = "errorifexists") -> None:
    writer = df
    if partition_cols:
        # one shuffle by partition value; AQE splits hot partitions and merges small ones
        writer = df.hint("rebalance", *partition_cols)
    w = writer.write.mode(mode)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)


def _partition_folder(path: str, cols: list[str], values: tuple) -> str:
    parts = [f"{c}={NULL_PARTITION if v is None else v}" for c, v in zip(cols, values)]
    return "/".join([path.rstrip("/")] + parts)


@dataclass
class StoredTable:
    """A Parquet table at ``path`` with a declared schema, optional key and partitions."""

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: list[str] | None = None
    partition_cols: list[str] | None = None
    last_touched: list[tuple] | None = None

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return read_stored(self.spark, self.path, self.schema)

    def _staging(self, tag: str) -> str:
        return f"{self.path.rstrip('/')}.__staging/{tag}-{uuid.uuid4().hex}"

    def _data_schema(self) -> T.StructType:
        parts = set(self.partition_cols or [])
        return T.StructType([f for f in self.schema.fields if f.name not in parts])

    def load(self, batch: DataFrame, mode: str, order: list[Column] | None = None,
             allow_repeats: bool = False, unique_by_construction: bool = False) -> int:
        """Apply ``batch`` with ``mode`` (append, ignore, upsert, replace); return its row count.

        ``unique_by_construction`` skips the key check for batches that hold
        one row per key of a source whose key is unique (a fact built one
        row per header), which saves a shuffle of all keys.
        """
        spark = self.spark
        types = {f.name: f.dataType for f in self.schema.fields}
        batch = batch.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                               for c in batch.columns])
        whole = sorted(batch.columns) == sorted(self.schema.fieldNames())
        obs = Observation(f"rows-{uuid.uuid4().hex}")
        stage_batch = self._staging("batch")
        # a first load of a whole-row batch is staged in its final layout and published by renaming
        direct = whole and order is None and self.partition_cols is not None and not self.exists()
        try:
            _write(batch.observe(obs, F.count(F.lit(1)).alias("rows")), stage_batch,
                   self.partition_cols if direct else None)
            rows = int(_observed(obs, "rows", lambda: read_stored(spark, stage_batch, batch.schema).count()))
            self.last_touched = []
            if rows == 0:
                return 0
            staged = read_stored(spark, stage_batch, batch.schema) if direct else \
                spark.read.schema(batch.schema).parquet(stage_batch)
            if mode != APPEND and not unique_by_construction:
                check_keys(staged, self.keys, allow_repeats=allow_repeats or order is not None)
            if direct:
                self.last_touched = _listed_partitions(spark, stage_batch, self.partition_cols, self.schema)
                _rename(spark, stage_batch, self.path)
                return rows
            if self.partition_cols:
                self.last_touched = [tuple(r) for r in staged.select(*self.partition_cols).distinct().collect()]
            if not self.exists():
                if whole and order is None and not self.partition_cols:
                    _rename(spark, stage_batch, self.path)
                else:
                    empty = spark.createDataFrame([], self.schema)
                    _write(apply_mode(mode, empty, staged, self.keys, order), self.path, self.partition_cols)
                return rows
            if mode == APPEND:
                _write(self._aligned(staged), self.path, self.partition_cols, mode="append")
            elif self.partition_cols:
                self._merge_partitions(staged, mode, order)
            else:
                self._merge_whole(staged, mode, order)
            return rows
        finally:
            _remove_own(spark, stage_batch)

    def append_rows(self, rows: DataFrame) -> None:
        """Append a few rows built on the Spark driver (such as an audit record) in one write."""
        if self.partition_cols:
            _write(self._aligned(rows), self.path, self.partition_cols, mode="append")
        else:
            self._aligned(rows).coalesce(1).write.mode("append").parquet(self.path)

    def _aligned(self, df: DataFrame) -> DataFrame:
        from tillflow.operators.relational import align_to_target
        return align_to_target(df, self.schema)

    def _merge_whole(self, staged: DataFrame, mode: str, order) -> None:
        result = apply_mode(mode, self.read(), staged, self.keys, order)
        stage_result = self._staging("result")
        try:
            _write(result, stage_result, None)
        except Exception:
            _remove_own(self.spark, stage_result)
            raise
        try:
            self.spark.read.schema(self.schema).parquet(stage_result).write.mode("overwrite").parquet(self.path)
        except Exception as e:
            raise RuntimeError(f"{self.path} was not fully written; its whole new content is in {stage_result}") from e
        _remove_own(self.spark, stage_result)

    def _key_range(self, staged: DataFrame):
        """Min and max of a single numeric key over the batch, or None."""
        if len(self.keys) != 1:
            return None
        key = self.keys[0]
        if not isinstance(staged.schema[key].dataType, (T.IntegerType, T.LongType, T.ShortType)):
            return None
        return staged.agg(F.min(key), F.max(key)).first()

    def _merge_partitions(self, staged: DataFrame, mode: str, order) -> None:
        cols = self.partition_cols
        target = self.read()
        candidates = target
        bounds = self._key_range(staged)
        if bounds is not None and bounds[0] is not None:
            # keys rise with arrival, so the batch's key range skips most target row groups
            candidates = target.where(F.col(self.keys[0]).between(F.lit(bounds[0]), F.lit(bounds[1])))
        # partition values are bounded by the table layout (dates), never by row count
        held = [tuple(r) for r in
                candidates.join(staged.select(*self.keys).hint("merge"), self.keys, "left_semi").select(*cols).distinct().collect()]
        touched = list({*self.last_touched, *held})
        self.last_touched = touched
        if not held and order is None:
            # only new keys: no stored row changes.  If this breaks off, the next load finds the keys and repairs their partitions
            _write(self._aligned(staged), self.path, cols, mode="append")
            return
        self.replace_partitions_from(
            apply_mode(mode, target.where(_partition_in(cols, touched)), staged, self.keys, order), touched)

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Remove the stored rows of all ``keys`` and put ``rows`` in their place; a key without rows is deleted.

        Only partitions that hold one of the keys or receive rows are rebuilt.  ``keys`` and ``rows`` must not read this
        table.  ``last_touched`` lists the rebuilt partitions.
        """
        keys = keys.select(*self.keys).distinct()
        if not self.exists():
            _write(self._aligned(rows), self.path, self.partition_cols)
            self.last_touched = [tuple(r) for r in self.read().select(*self.partition_cols).distinct().collect()]
            return
        bounds, stored = self._key_range(keys), self.read()
        near = stored if bounds is None or bounds[0] is None else stored.where(F.col(self.keys[0]).between(*map(F.lit, bounds)))
        held = near.join(keys, self.keys, "left_semi").select(*self.partition_cols)
        touched = [tuple(r) for r in held.union(rows.select(*self.partition_cols)).distinct().collect()]
        self.last_touched = touched
        if touched:
            kept = stored.where(_partition_in(self.partition_cols, touched)).join(keys, self.keys, "left_anti")
            self.replace_partitions_from(kept.unionByName(self._aligned(rows)), touched)

    def replace_partitions_from(self, rows: DataFrame, touched: list[tuple] | None = None) -> None:
        """Overwrite the partitions present in ``rows`` (plus ``touched`` ones, emptied if absent).

        New partitions are published before old ones are emptied.  If a load breaks off in between,
        a moved key stands in both; running the load again finds and repairs both partitions.
        """
        cols = self.partition_cols
        rows, obs = self._aligned(rows), Observation(f"partitions-{uuid.uuid4().hex}")
        # Spark writes the new partitions beside the table and puts them in place when all are complete
        seen = rows.observe(obs, F.collect_set(F.struct(*cols)).alias("partitions"))
        (seen.hint("rebalance", *cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*cols).parquet(self.path))
        if not touched:
            return
        written = {tuple(r) for r in _observed(obs, "partitions", lambda: rows.select(*cols).distinct().collect())}
        for values in touched:
            if tuple(values) not in written:
                folder = _partition_folder(self.path, cols, values)
                if path_exists(self.spark, folder):
                    self.spark.createDataFrame([], self._data_schema()).write.mode("overwrite").parquet(folder)

    def overwrite_partitions(self, rows: DataFrame, touched: list[tuple] | None = None) -> None:
        """Replace whole partitions by ``rows``; other partitions stay as they are."""
        if not self.exists():
            if touched is not None or not rows.isEmpty():
                _write(self._aligned(rows), self.path, self.partition_cols)
            return
        self.replace_partitions_from(rows, touched)


def _observed(obs: Observation, name: str, recount):
    """A value noted while writing; an empty input whose plan Spark skipped entirely is looked at again."""
    try:
        metrics = obs.get
    except Exception:
        return recount()
    return metrics[name] if metrics and metrics.get(name) is not None else recount()


def _listed_partitions(spark: SparkSession, path: str, cols: list[str], schema: T.StructType) -> list[tuple]:
    """Partition values of a partitioned folder, read from its folder names (no data is read)."""
    from urllib.parse import unquote
    fs, root = _fs(spark, path)
    types = {f.name: f.dataType for f in schema.fields}

    def parse(col: str, text: str):
        text = unquote(text)
        if text == NULL_PARTITION:
            return None
        t = types[col]
        if isinstance(t, T.DateType):
            return dt.date.fromisoformat(text)
        if isinstance(t, (T.IntegerType, T.LongType, T.ShortType)):
            return int(text)
        return text

    found = [((), root)]
    for col in cols:
        deeper = []
        for values, folder in found:
            for st in fs.listStatus(folder):
                name = st.getPath().getName()
                if st.isDirectory() and name.startswith(f"{col}="):
                    deeper.append((values + (parse(col, name[len(col) + 1:]),), st.getPath()))
        found = deeper
    return [values for values, _ in found]


def _partition_in(cols: list[str], values: list[tuple]) -> Column:
    if not values:
        return F.lit(False)
    if len(cols) == 1:
        known = F.col(cols[0]).isin(*[v[0] for v in values if v[0] is not None])
        return known | F.col(cols[0]).isNull() if (None,) in [tuple(v) for v in values] else known
    cond = F.lit(False)
    for v in values:
        term = F.lit(True)
        for c, x in zip(cols, v):
            term = term & F.col(c).eqNullSafe(F.lit(x))
        cond = cond | term
    return cond


class DerivedPartitions:
    """A stored table partitioned by columns computed from its own data, such as a creation month.

    Rows of a daily batch then fall into few partitions, so keyed loads
    rebuild those partitions only.  The derived columns are added on the way
    in and dropped on the way out.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str] | None,
                 derived: dict[str, tuple[Column, T.DataType]]):
        full = T.StructType(schema.fields + [T.StructField(n, t, True) for n, (_, t) in derived.items()])
        self.inner = StoredTable(spark, path, full, keys, list(derived))
        self.schema = schema
        self.derived = derived
        self.path = path

    def _with_derived(self, df: DataFrame) -> DataFrame:
        return df.select(*df.columns, *[e.alias(n) for n, (e, _) in self.derived.items()])

    def exists(self) -> bool:
        return self.inner.exists()

    def load(self, batch: DataFrame, mode: str, **kw) -> int:
        return self.inner.load(self._with_derived(batch), mode, **kw)

    def read(self) -> DataFrame:
        return self.inner.read().drop(*self.derived)

    @property
    def last_touched(self):
        return self.inner.last_touched
