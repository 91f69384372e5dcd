"""Read document collections exported as JSON lines, with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def read_documents(spark: SparkSession, path: str, schema: T.StructType, time_zone: str = "UTC",
                   timestamp_format: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan a JSON-lines export into typed documents and quarantined lines.

    Each line is parsed with ``from_json`` against the schema in permissive
    mode: fields missing from a document are NULL, unknown fields are
    ignored, and a line that is blank, not one JSON object, or has a field of
    the wrong type goes to quarantine with its text.  Times without an
    offset are read in ``time_zone``.
    """
    wire = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "timeZone": time_zone}
    if timestamp_format:
        opts["timestampFormat"] = timestamp_format
    lines = spark.read.text(path).select(F.col("value").alias("body"))
    parsed = lines.select("body", F.from_json("body", wire, opts).alias("d"))
    good = F.coalesce(F.ltrim("body").startswith("{") & F.col("d").isNotNull()
                      & F.col(f"d.{CORRUPT}").isNull(), F.lit(False))
    docs = parsed.where(good).select(*[F.col(f"d.{c}").alias(c) for c in schema.fieldNames()])
    quarantine = parsed.where(~good).select("body")
    return docs, quarantine
