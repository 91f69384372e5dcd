"""Read the point-of-sale tables and stored tillflow tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.schemas import SOURCE_TABLES


def table_path(root: str, name: str) -> str:
    """Path of a source table's Parquet dataset below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table below ``root`` with its declared schema."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(root, name))


class Sources:
    """Lazy accessors for the source tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_source(self.spark, self.root, name)
        raise AttributeError(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_stored(spark: SparkSession, path: str, schema: T.StructType,
                partition_cols: list[str] | None = None) -> DataFrame:
    """Read a stored tillflow table; a table never written reads as empty.

    ``schema`` lists the columns in output order; partition columns are
    recovered from the folder names with their declared types.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*schema.fieldNames())


def read_mart_period(spark: SparkSession, path: str, schema: T.StructType, date_col: str,
                     start, end) -> DataFrame:
    """Read the rows of a date-partitioned mart with ``start <= date <= end``.

    The filter is on the partition column, so only the folders of the period
    are listed and scanned (see ``PartitionFilters`` in the plan).
    """
    df = read_stored(spark, path, schema)
    return df.where(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
