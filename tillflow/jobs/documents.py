"""Document jobs: dump reading, field census, projections and keyed loads of menu documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions import cleanse as CL
from tillflow.operators.load import REPLACE, UPSERT
from tillflow.operators.relational import project_document as project, select_rename as rename
from tillflow.operators.store import DerivedPartitions
from tillflow.plans import documents as D
from tillflow.sources.tables import Sources
from tillflow.warehouse import Warehouse

WINDOW = ("2024-03-01 00:00:00", "2024-04-01 00:00:00")
KEY_BUCKETS = 16


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).item_documents


def _keyed(wh: Warehouse, name: str, schema) -> DerivedPartitions:
    """A document table keyed by id and partitioned by a hash bucket of the id.

    Versions of a document arrive at any time, so no date clusters a batch;
    hashing spreads ids evenly and a load rebuilds only the buckets its ids
    fall into.
    """
    bucket = (F.pmod(F.xxhash64(F.col("id")), F.lit(KEY_BUCKETS)).cast("int"), T.IntegerType())
    return DerivedPartitions(wh.spark, wh.path(name), schema, ["id"], {"key_bucket": bucket})


def _zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def read_document_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed documents of the dump; bad lines are written to a quarantine table."""
    wh = Warehouse.fresh(spark, "read_document_dump")
    docs, bad = D.parse_dump(Sources(spark, data_dir).item_dump)
    quarantine = wh.table("item_dump_quarantine", bad.schema, keys=["line_no"])
    quarantine.load(bad, "append")
    return docs


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields found in the dump, with how many documents carry each and how many hold null."""
    return D.field_census(Sources(spark, data_dir).item_dump)


def field_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level field of the dump, how many documents hold it as each JSON type."""
    return D.field_type_census(Sources(spark, data_dir).item_dump)


def filter_changed_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents created or updated in the March 2024 window (UTC, both ends included)."""
    return D.changed_documents(_docs(spark, data_dir), *WINDOW)


def project_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents reduced to the projection {name: 1, tags: 1}; the object id is kept."""
    return project(_docs(spark, data_dir), {"name": 1, "tags": 1})


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents renamed by a field map; a mapped field no document has becomes a NULL column."""
    return rename(_docs(spark, data_dir), {"_id": "item_doc_id", "name": "item_name",
                                           "has_active_status": "is_active", "colour": "colour_name"})


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags, variants and meta of each document as lossless JSON text."""
    docs = _docs(spark, data_dir).select("_id", "tags", "variants", "meta")
    return CL.nested_to_json(docs, suffix="_json").select("_id", "tags_json", "variants_json", "meta_json")


def array_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags of each document joined with ', ' (NULL elements skipped)."""
    docs = _docs(spark, data_dir).select("_id", "tags")
    return CL.array_to_string(docs, ["tags"]).withColumnRenamed("tags", "tags_text")


def document_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of each document by updated_at (NULL lowest)."""
    return D.latest_documents(_docs(spark, data_dir))


def document_upsert(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Changed documents, latest version per id, upserted into a keyed table with nested values as JSON."""
    wh = warehouse or Warehouse.fresh(spark, "document_upsert")
    batch = D.upsert_rows(D.latest_documents(D.changed_documents(_docs(spark, data_dir), *WINDOW)), _zone(spark))
    table = _keyed(wh, "item_documents_keyed", batch.schema)
    table.load(batch, UPSERT)
    return table.read()


def document_bulk_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Changed documents, latest version per id, loaded flat with whole-row replacement."""
    wh = warehouse or Warehouse.fresh(spark, "document_bulk_load")
    batch = D.flat_rows(D.latest_documents(D.changed_documents(_docs(spark, data_dir), *WINDOW)), _zone(spark))
    table = _keyed(wh, "item_documents_flat", batch.schema)
    table.load(batch, REPLACE)
    return table.read()
