"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import run_folder


class WorkFolder:
    """A fresh folder of one run; a table stored there survives the loss of executors."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path, self.count = spark, run_folder(spark, job), 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write a table and return it as read back, with its lineage cut."""
        self.count += 1
        path = f"{self.path}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
