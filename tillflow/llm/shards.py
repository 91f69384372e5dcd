"""Divide a corpus into shards of nearly equal bytes whose documents are alike in metadata.

A k-d tree: a part of the corpus is split at the weighted median of the dimension in which it is widest, and so are its
halves, until each part is one shard.  So a shard covers a short range of lengths, sources and languages, and a reader
can pass over shards by these ranges.  The medians come from counts of bytes along each dimension, which grow finer only
around the median; no task and no list ever holds a part's documents.  DataFrame functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.ranks import rank_within
from tillflow.llm.storage import WorkFolder

#: Counts along a dimension in one pass.
BIN_BITS = 14
#: A split may be off its mark by this share of a shard's bytes.
TOLERANCE = 1 / 2000
#: A place on a dimension has its value in the upper bits; ties are in order of text, then of id, in the lower 32.
HIGHEST_VALUE, TIE_BITS, LAST_PLACE = (1 << 30) - 1, 32, (1 << 62) - 1


def text_size() -> Column:
    """A document's bytes in UTF-8 and one for its end; null texts have none."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def first_letters(value: Column) -> Column:
    """A number that orders texts by their first seven bytes; null comes first."""
    return F.coalesce(F.conv(F.rpad(F.hex(F.substring(F.encode(value, "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("double"), F.lit(-1.0))


def document_dimensions() -> dict[str, Column]:
    """How documents are told apart: by length on a scale of powers, source and language."""
    return {"length": F.log2(text_size()), "source": first_letters(F.col("source")), "language": first_letters(F.col("lang"))}


@dataclass
class Part:
    """A node of the tree, to become so many shards; rows beyond ``cut`` on ``dimension`` go to its second child."""

    shards: int
    dimension: int = 0
    cut: int = LAST_PLACE


@dataclass
class Search:
    """Where the cut of a part is looked for: between two places, with so many bytes before them and wanted before the cut."""

    low: int
    high: int
    before: int
    wanted: float

    @property
    def shift(self) -> int:
        return max(0, (self.high - self.low).bit_length() - BIN_BITS)


def _of_part(numbers: list[int]) -> Column:
    return F.get(F.lit(numbers), F.col("_part"))


def _places(bounds: list[tuple[float, float]]) -> Column:
    """The place of a row on each dimension, from ``_values`` and ``_tie``."""
    def place(d: int, low: float, high: float) -> Column:
        value = F.floor((F.get("_values", F.lit(d)) - low) / ((high - low) or 1.0) * HIGHEST_VALUE)
        return F.shiftleft(value.cast("long"), TIE_BITS) + F.col("_tie")

    return F.array(*[place(d, *b) for d, b in enumerate(bounds)])


def _descend(rows: DataFrame, levels: list[list[Part]]) -> DataFrame:
    """The rows with ``_part``, the number of their part, carried on through ``levels``."""
    for level in levels:
        beyond = F.get("_places", _of_part([p.dimension for p in level])) > _of_part([p.cut for p in level])
        rows = rows.withColumn("_part", 2 * F.col("_part") + beyond.cast("int"))
    return rows


def _split(rows: DataFrame, parts: list[Part], dimensions: int, tolerance: float) -> None:
    """Set the dimension and the cut of each part that is to become several shards."""
    ends = [f(F.get("_places", F.lit(d))).alias(f"{f.__name__}{d}") for d in range(dimensions) for f in (F.min, F.max)]
    searches = {}
    for r in rows.groupBy("_part").agg(F.sum("_size").alias("size"), *ends).collect():
        part = parts[r["_part"]]
        if part.shards > 1:
            part.dimension = max(range(dimensions), key=lambda d: (r[f"max{d}"] >> TIE_BITS) - (r[f"min{d}"] >> TIE_BITS))
            searches[r["_part"]] = Search(r[f"min{part.dimension}"], r[f"max{part.dimension}"], 0, r.size * (part.shards // 2) / part.shards)
    place = F.get("_places", _of_part([p.dimension for p in parts]))
    while searches:
        of = lambda value, rest: _of_part([value(searches[n]) if n in searches else rest for n in range(len(parts))])
        low = of(lambda s: s.low, LAST_PLACE)
        bins = F.call_function("shiftright", place - low, of(lambda s: s.shift, 0))
        sizes = (rows.where(place.between(low, of(lambda s: s.high, -1))).groupBy("_part", bins.alias("bin")).agg(F.sum("_size").alias("size"))
                 .withColumn("upto", F.sum("size").over(Window.partitionBy("_part").orderBy("bin"))))
        reached = sizes.where(F.col("upto") >= of(lambda s: int(s.wanted) - s.before, 0))
        for r in reached.groupBy("_part").agg(F.min(F.struct("bin", "size", "upto")).alias("at")).collect():
            (number, size, upto), s = r["at"], searches.pop(r["_part"])
            start = s.low + (number << s.shift)
            end, upto = min(start + (1 << s.shift) - 1, s.high), s.before + upto
            if s.shift and size > tolerance:
                searches[r["_part"]] = Search(start, end, upto - size, s.wanted)
            else:  # the nearer end of the last bin
                parts[r["_part"]].cut = end if upto - s.wanted <= s.wanted - (upto - size) else start - 1


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int | None = 16, target_bytes: int | None = None,
                    dimensions: dict[str, Column] | None = None) -> DataFrame:
    """All rows with ``size`` (bytes and one), ``shard`` and ``slot``, a gapless number from 0 in the shard.

    There are ``shards`` shards, or as many as hold about ``target_bytes`` each.  Their bytes differ by little more than the
    longest documents.  Equal texts with equal metadata lie next to each other, so few of them are divided.  ``dimensions``
    are numbers to tell documents apart by.  Null texts have size 1; null metadata come first.  Rows alike in ``doc_id``,
    text and metadata always share a shard.  Columns named like an output column are replaced, all others kept.  The
    driver keeps the tree, a few numbers for each shard.
    """
    docs, chosen = docs.drop("size", "shard", "slot"), list((dimensions or document_dimensions()).values())
    tie = F.shiftleft(F.pmod(F.xxhash64("text"), F.lit(1 << 16)), 16) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 16))
    measured = docs.select("*", text_size().alias("_size"), tie.alias("_tie"), F.array(*chosen).alias("_values"))
    work = WorkFolder(spark, "shards")
    rows = work.store(measured.select("_size", "_tie", "_values"))
    totals = rows.agg(F.coalesce(F.sum("_size"), F.lit(0)), *[F.coalesce(f(F.get("_values", F.lit(d))), F.lit(0.0))
                                                             for d in range(len(chosen)) for f in (F.min, F.max)]).first()
    places = _places(list(zip(totals[1::2], totals[2::2])))
    shards = max(1, round(totals[0] / target_bytes)) if target_bytes else shards
    levels, parts = [], [Part(shards)]
    rows = rows.select("_size", places.alias("_places"), F.lit(0).alias("_part"))
    while max(p.shards for p in parts) > 1:
        _split(rows, parts, len(chosen), TOLERANCE * totals[0] / shards)
        levels.append(parts)
        rows = work.store(_descend(rows, [parts]))
        parts = [Part(n) for p in parts for n in ((p.shards // 2, p.shards - p.shards // 2) if p.shards > 1 else (p.shards, 0))]
    first = [sum(p.shards for p in parts[:n]) for n in range(len(parts))]
    placed = _descend(measured.select("*", places.alias("_places"), F.lit(0).alias("_part")), levels).select(
        *docs.columns, F.col("_size").alias("size"), _of_part(first).alias("shard"), "_tie")
    return rank_within(placed, ["shard"], ["doc_id", "_tie"], "slot").drop("_tie")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, without their texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    summed = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shard_documents(spark, summed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
