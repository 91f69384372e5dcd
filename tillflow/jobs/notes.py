"""Text cleansing jobs over the transaction note column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import cleanse as CL
from tillflow.sources.tables import Sources


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).pos_transaction.select("id_transaction", F.col("transaction_catatan").alias("note"))


def clean_by_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction notes with each run of CR, LF and tab replaced by one space."""
    return CL.clean_by_regex(_notes(spark, data_dir), r"[\r\n\t]+")


def strip_control_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction notes with NUL turned into a space and CR removed."""
    return CL.strip_control_chars(_notes(spark, data_dir))
