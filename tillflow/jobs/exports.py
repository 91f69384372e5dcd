"""Export jobs: CSV, JSON lines and Parquet files, split exports with manifests, dated paths."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.jobs import tax as TX
from tillflow.operators import export as E
from tillflow.plans import tax as X
from tillflow.session import run_folder
from tillflow.sources.sql import run_parameterized_sql as run_sql
from tillflow.sources.tables import Sources

CSV_COLUMNS = ["id_transaction", "transaction_no_nota", "transaction_total", "transaction_catatan"]


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the header notes as CSV files, and return the CSV records of the export."""
    rows = Sources(spark, data_dir).pos_transaction.select(*CSV_COLUMNS)
    E.export_csv(rows, f"{run_folder(spark, 'export_csv')}/pos_transaction_csv")
    return E.csv_records(rows)


def export_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write menu documents as UTF-8 JSON lines and return the lines read back from the files."""
    path = f"{run_folder(spark, 'export_ndjson')}/item_documents_json"
    E.export_ndjson(Sources(spark, data_dir).item_documents, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write item attributes as Parquet with widened types and return what was written."""
    path = f"{run_folder(spark, 'export_parquet')}/m_item_attribute_parquet"
    E.export_parquet(Sources(spark, data_dir).m_item_attribute, path)
    return spark.read.parquet(path)


def export_split(spark: SparkSession, data_dir: str, max_bytes: int = 256 * 1024, gzip: bool = True) -> DataFrame:
    """Split the header export into numbered gzip CSV files near a byte limit; returns the manifest."""
    rows = Sources(spark, data_dir).pos_transaction.select(*CSV_COLUMNS)
    path = f"{run_folder(spark, 'export_split')}/pos_transaction_split"
    E.export_split(rows, path, "csv", max_bytes=max_bytes, gzip=gzip)
    return E.manifest(spark, path, "csv", rows.schema)


def table_export(spark: SparkSession, data_dir: str, max_bytes: int = 1024 * 1024) -> DataFrame:
    """Query the valid headers, export them to split JSON files with a schema file; returns the manifest."""
    src = Sources(spark, data_dir).pos_transaction
    rows = src.where(F.col("status") == "1").drop("transaction_type_detail")
    root = run_folder(spark, "table_export")
    E.export_split(rows, f"{root}/files", "json", max_bytes=max_bytes)
    E.write_schema_file(spark, f"{root}/schema", rows.schema)
    return E.manifest(spark, f"{root}/files", "json")


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of a CSV export of the headers, plus its schema file."""
    rows = Sources(spark, data_dir).pos_transaction.select(*CSV_COLUMNS)
    root = run_folder(spark, "export_manifest")
    E.export_csv(rows, f"{root}/files")
    E.write_schema_file(spark, f"{root}/schema", rows.schema)
    return E.manifest(spark, f"{root}/files", "csv", rows.schema)


def export_dated(spark: SparkSession, data_dir: str, day="2023-10-01", key: str = "tax/daily/",
                 replace: bool = False, base: str | None = None) -> DataFrame:
    """Write the daily tax rows of ``day`` to ``key + day + .csv`` and read them back."""
    base = base or run_folder(spark, "export_dated")
    d = dt.date.fromisoformat(str(day))
    rows = TX.build_fact(spark, data_dir, start=f"{d} 00:00:00", end=f"{d + dt.timedelta(days=1)} 00:00:00", closed=False)
    daily = X.tax_daily(rows)
    path = E.export_dated(daily, base, key, day, "csv", replace=replace)
    return E.read_dated_csv(spark, path, X.DAILY_SCHEMA)


def run_parameterized_sql(spark: SparkSession, data_dir: str, start="2024-01-01", end="2024-02-01") -> DataFrame:
    """Monthly takings per merchant through bound parameters, with the session zone scoped to UTC."""
    view = f"pos_transaction_{uuid.uuid4().hex[:12]}"
    Sources(spark, data_dir).pos_transaction.createOrReplaceTempView(view)
    text = (f"SELECT m_user_id_user, count(*) AS transactions, sum(transaction_total) AS total "
            f"FROM {view} WHERE status = :status AND transaction_tgl >= CAST(:start AS TIMESTAMP_NTZ) "
            f"AND transaction_tgl < CAST(:end AS TIMESTAMP_NTZ) GROUP BY m_user_id_user")
    try:
        return run_sql(spark, text, {"status": "1", "start": f"{start} 00:00:00", "end": f"{end} 00:00:00"},
                       settings={"spark.sql.session.timeZone": "UTC"})
    finally:
        spark.catalog.dropTempView(view)
