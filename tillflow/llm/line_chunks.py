"""Remove blocks of lines that occur elsewhere in the corpus, with DataFrame functions only.

Texts are compared by pairs of neighbouring lines.  A shared block of two or more
lines is a run of shared pairs, so it is found whole, wherever it starts and ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.storage import WorkFolder


def line_pairs(text: Column) -> Column:
    """Each line of a text with the one after it, as structs of ``a`` and ``b``."""
    def pairs(lines: Column) -> Column:
        n = F.size(lines) - 1
        return F.zip_with(F.slice(lines, 1, n), F.slice(lines, 2, n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    return F.transform(F.array(F.split(text, "\n")), pairs)[0]


def remove_repeated_chunks(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All rows with repeated blocks of two or more lines cut from ``text``, and ``removed_lines``.

    A line goes if it and a neighbour stand in the same order at an earlier place, by ``doc_id`` (nulls first) and line.  Two
    neighbours that recur later stay together where they come first, even if one of them could go with its other neighbour.  Pairs are found by hash and compared byte by byte before one is removed.  Two
    empty lines are no pair.  Null and empty texts stay as they are; a text with nothing but empty lines left
    becomes empty.  Rows alike in ``doc_id`` and ``text`` are treated alike.  A column named ``removed_lines`` is replaced;
    others are kept.
    """
    work = WorkFolder(spark, "line_blocks")
    docs = docs.drop("removed_lines")
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    pairs = docs.where(F.instr("text", "\n") > 0).select(key.alias("row"), F.posexplode(line_pairs(F.col("text"))).alias("at", "pair"))
    pairs = pairs.where("pair.a != '' or pair.b != ''").select(
        F.xxhash64("pair.a", "pair.b").alias("hash"), F.struct("row", "at").alias("place"), "pair")
    repeated = pairs.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last").drop("last")
    found = work.store(pairs.join(repeated, "hash"))
    originals = found.where("place = first").select("hash", F.col("pair").alias("original")).dropDuplicates(["hash"])
    known = found.join(originals, "hash").where("place = first or pair = original")
    starts = lambda condition, name: F.collect_set(F.when(F.expr(condition), F.col("place.at"))).alias(name)
    removed = known.groupBy(F.col("place.row").alias("row")).agg(starts("place != first", "_starts"), starts("place = first", "_firsts"))
    removed = removed.where(F.size("_starts") > 0).select(F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash"), "_starts", "_firsts")
    marked = docs.join(removed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")

    def rest(lines: Column) -> Column:
        both = lambda starts: F.concat(starts, F.transform(starts, lambda i: i + 1))
        gone = F.array_except(both("_starts"), both("_firsts"))
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i))

    lines = F.split("text", "\n")
    left = F.when(F.col("_starts").isNotNull(), F.transform(F.array(lines), rest)[0])
    marked = marked.withColumn("_left", F.when(F.array_join(left, "") == "", F.array().cast("array<string>")).otherwise(left))
    text = F.when(F.col("_left").isNull(), F.col("text")).otherwise(F.array_join("_left", "\n"))
    return marked.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns],
                         F.when(F.col("_left").isNull(), 0).otherwise(F.size(lines) - F.size("_left")).alias("removed_lines"))


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated blocks of lines."""
    return remove_repeated_chunks(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
