"""Menu documents: reading dumps, picking latest versions, and shaping rows for keyed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions import cleanse as CL
from tillflow.functions.scalars import instant_to_wall, json_object
from tillflow.operators.filters import filter_changed_any
from tillflow.operators.relational import latest_per_key
from tillflow.schemas import ITEM_DOCUMENTS, META, VARIANT

CORRUPT = "_corrupt_record"
_OID = T.StructType([T.StructField("$oid", T.StringType(), True)])
_DATE = T.StructType([T.StructField("$date", T.StringType(), True)])

# The export's wire shape: object ids and dates are extended-JSON wrappers.
DUMP_WIRE = T.StructType([
    T.StructField("_id", _OID), T.StructField("merchant_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("has_active_status", T.BooleanType()), T.StructField("created_at", _DATE),
    T.StructField("updated_at", _DATE), T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("variants", T.ArrayType(VARIANT)), T.StructField("meta", META),
    T.StructField(CORRUPT, T.StringType()),
])

DUMP_SCHEMA = T.StructType([T.StructField("line_no", T.LongType())] + list(ITEM_DOCUMENTS.fields))


def utc(value: str) -> Column:
    """A UTC instant literal, independent of the session zone."""
    return F.lit(f"{value}+00:00").cast("timestamp")


def parse_dump(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a JSON-lines export into typed documents and quarantined lines.

    A line that is not one JSON object, has a known field of another JSON type or an
    unreadable time lands in quarantine with its line number and body.
    """
    parsed = dump.select("line_no", "body", json_object(F.col("body")).alias("v"), F.from_json(
        "body", DUMP_WIRE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}).alias("d"))

    def fits(path: str, pattern: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get("v", path, "variant"))
        return F.coalesce(kind.rlike(f"^({pattern}|VOID)$"), F.lit(True))

    def readable(field: str) -> Column:
        text = F.col(f"d.{field}").getField("$date")
        return text.isNull() | text.try_cast("timestamp").isNotNull()

    typed = (fits("$._id['$oid']", "STRING") & fits("$.name", "STRING") & fits("$.tags", "ARRAY<(STRING|VOID)>")
             & fits("$.meta.note", "STRING") & fits("$.variants", "((?!sku: (?!STRING|VOID)).)*")
             & fits("$.created_at['$date']", "STRING") & fits("$.updated_at['$date']", "STRING"))
    good = F.coalesce(F.col("v").isNotNull() & F.col("d").isNotNull() & F.col(f"d.{CORRUPT}").isNull() & typed
                      & readable("created_at") & readable("updated_at"), F.lit(False))
    docs = parsed.where(good).select(
        "line_no",
        F.col("d._id").getField("$oid").alias("_id"),
        F.col("d.merchant_id").alias("merchant_id"), F.col("d.name").alias("name"),
        F.col("d.has_active_status").alias("has_active_status"),
        F.col("d.created_at").getField("$date").try_cast("timestamp").alias("created_at"),
        F.col("d.updated_at").getField("$date").try_cast("timestamp").alias("updated_at"),
        F.col("d.tags").alias("tags"), F.col("d.variants").alias("variants"), F.col("d.meta").alias("meta"))
    quarantine = parsed.where(~good).select("line_no", "body")
    return docs, quarantine


def field_census(dump: DataFrame) -> DataFrame:
    """Union of top-level fields over the lines that parse as one JSON object, with null counts."""
    return _entries(dump).groupBy("field").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if(F.schema_of_variant("value") == "VOID").alias("null_docs"))


def _entries(dump: DataFrame) -> DataFrame:
    """``field`` and ``value`` (a variant) of each top-level field of the lines that are one JSON object."""
    objects = dump.select(json_object(F.col("body")).alias("v")).where(F.col("v").isNotNull())
    entries = objects.lateralJoin(dump.sparkSession.tvf.variant_explode(F.col("v").outer()))
    return entries.where(F.col("key").isNotNull()).select(F.col("key").alias("field"), "value")


def latest_documents(docs: DataFrame, key: str = "_id", version: str = "updated_at") -> DataFrame:
    """One row per object id: the greatest ``version`` wins (NULL lowest)."""
    return latest_per_key(docs, [key], [F.col(version).isNotNull(), F.col(version)])


def changed_documents(docs: DataFrame, start: str, end: str, cols=("created_at", "updated_at")) -> DataFrame:
    """Documents with any listed instant in the closed UTC window."""
    return filter_changed_any(docs, list(cols), f"{start}+00:00", f"{end}+00:00", zone_cast="timestamp")


def upsert_rows(docs: DataFrame, session_zone: str, offset: str = "+07:00") -> DataFrame:
    """Rows for a keyed table without nested types: JSON text for nested fields, local-time text."""
    def local_text(c: str) -> Column:
        return F.date_format(instant_to_wall(F.col(c), session_zone, offset), f"yyyy-MM-dd HH:mm:ss'{offset}'")

    name = F.when(F.col("name").isin("None", "nan", ""), F.lit(None).cast("string")).otherwise(F.col("name"))
    opts = {"ignoreNullFields": "false"}
    return docs.select(
        F.col("_id").alias("id"), "merchant_id", name.alias("name"),
        F.col("has_active_status").alias("is_active"),
        local_text("created_at").alias("created_at"), local_text("updated_at").alias("updated_at"),
        F.to_json("tags", opts).alias("tags"), F.to_json("variants", opts).alias("variants"),
        F.to_json("meta", opts).alias("meta"))


def flat_rows(docs: DataFrame, session_zone: str) -> DataFrame:
    """Rows for a flat table: UTC wall clock, epoch placeholders as NULL, tags joined with ', '."""
    name = F.when(F.col("name").isin("nan", ""), F.lit(None).cast("string")).otherwise(F.col("name"))
    rows = docs.select(
        F.col("_id").alias("id"), "merchant_id", name.alias("name"), F.col("has_active_status").alias("is_active"),
        instant_to_wall(F.col("created_at"), session_zone).alias("created_at"),
        instant_to_wall(F.col("updated_at"), session_zone).alias("updated_at"), "tags")
    return CL.array_to_string(CL.null_epoch_timestamps(rows, ["created_at", "updated_at"]), ["tags"])


def field_type_census(dump: DataFrame) -> DataFrame:
    """Per top-level field of the lines that parse as one JSON object: documents holding each JSON type.

    Lines are parsed into the variant type and their top-level entries
    exploded, so a field written as text in some documents and as a number
    in others shows up as two rows.
    """
    kind = F.regexp_extract(F.schema_of_variant("value"), r"^([A-Z]+)", 1)
    json_type = (F.when(kind == "OBJECT", "object").when(kind == "ARRAY", "array")
                 .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
                 .when(kind == "VOID", "null").otherwise("number"))
    return (_entries(dump)
            .groupBy("field", json_type.alias("json_type")).agg(F.count(F.lit(1)).alias("docs")))
