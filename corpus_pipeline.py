"""From raw documents to packed training sequences: filter, remove repetitions, mix sources, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.line_chunks import remove_repeated_chunks
from tillflow.llm.mixing import mix_sources, size_weights
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.packing import pack_documents
from tillflow.llm.quality_model import score_quality
from tillflow.llm.storage import WorkFolder

#: Sequences follow the mix from one stretch of so many slots to the next; within one, they are ordered to leave little room.
SLOTS_PER_WINDOW = 16


def with_row_ids(docs: DataFrame) -> DataFrame:
    """The documents, each once, with ``row_id``: the ``doc_id``, or an id of their own for rows that share theirs or have none.

    Of rows alike in all columns one stays.
    """
    shared = docs.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1 or _id is null").select("_id")
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    own = F.lit(-(1 << 62)) - F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 62))
    return docs.join(shared, same, "left_anti").withColumn("row_id", F.col("doc_id")).union(
        docs.join(shared, same, "left_semi").dropDuplicates().withColumn("row_id", own))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, each once: of rows alike in all columns one stays.

    Rows that share a ``doc_id`` but differ are judged each by its own text.
    """
    rows = with_row_ids(docs)
    named = rows.select(F.col("row_id").alias("doc_id"), "text")
    known = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    rejected = score_quality(spark, named, known).where("predicted = 0").select(F.col("doc_id").alias("row_id"))
    return rows.join(rejected, "row_id", "left_anti").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without blocks of lines that stand in earlier ones; those with nothing left go."""
    cut = remove_repeated_chunks(spark, docs)
    left = cut.where((F.col("removed_lines") == 0) | (F.length("text") > 0))
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return left.withColumn("n_chars", n_chars).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share most of their runs of five words.

    Rows that share a ``doc_id`` but differ are documents of their own.
    """
    rows = with_row_ids(docs)
    found = near_duplicates(spark, rows.select(F.col("row_id").alias("doc_id"), "text"), width=5)
    dropped = found.where("not kept").select(F.col("doc_id").alias("row_id"))
    return rows.join(dropped, "row_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in mixed order, with their place in it (``mix_slot``)."""
    return mix_sources(spark, docs, size_weights(docs)).drop("mix_offset")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences in the order of the mix: each holds documents of one stretch of ``SLOTS_PER_WINDOW`` slots."""
    stretch = F.floor(F.col("mix_slot") / SLOTS_PER_WINDOW).cast("string")
    return pack_documents(spark, docs, window=F.lpad(stretch, 19, "0"))


STAGES = [
    ("quality classifier", keep_good),
    ("line deduplication", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the stored result of the one before."""
    work, docs = WorkFolder(spark, "corpus_pipeline"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = work.store(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
