"""Interleave sources so that every stretch of the corpus has their target weights.

Each source's documents form blocks.  As in proportionate-fair scheduling, the
k-th block of a source with weight w may be placed from slot (k - 1) / w on and is
due by slot k / w; taking the due date that comes first in every slot keeps each
source within one block of its target at all times.  Times come from the weights as
they are, without rounding to shares.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.ranks import rank_within

BLOCK_DOCUMENTS = 64
#: A corpus has about so many blocks at most; those of a larger one hold more documents.
MOST_BLOCKS = 1 << 17


def schedule(blocks: dict[str | None, int], weights: dict[str | None, float]) -> list[tuple[str | None, int, int]]:
    """(source, block, slot) for all blocks, the earliest due date first among those that may be placed.

    When a source has no blocks left, the others share its slots by their weights.
    """
    total = sum(weights[s] for s in blocks)
    share = {s: max(1, round(weights[s] / total * (1 << 80))) for s in blocks}  # whole numbers, so that sums stay exact
    active, now, placed, out = sum(share.values()), 0.0, dict.fromkeys(blocks, 0), []
    waiting, ready = [(0.0, str(s), s is None, s) for s in blocks], []
    heapify(waiting)
    for slot in range(sum(blocks.values())):
        now += (1 << 80) / active
        while waiting and (waiting[0][0] < now - 1e-6 or not ready):
            _, *name, source = heappop(waiting)
            heappush(ready, ((placed[source] + 1) * (1 << 80) / share[source], *name, source))
        _, *name, source = heappop(ready)
        out.append((source, placed[source], slot))
        placed[source] += 1
        if placed[source] < blocks[source]:
            heappush(waiting, (placed[source] * (1 << 80) / share[source], *name, source))
        else:
            active -= share[source]
            active = active or 1
    return out


def size_weights(docs: DataFrame, power: float = 0.7) -> dict[str | None, float]:
    """Weights that grow as a power of each source's documents, so that small sources count for more."""
    return {s: n ** power for s, n in docs.groupBy("source").count().collect()}


def mix_sources(spark: SparkSession, docs: DataFrame, weights: dict[str | None, float],
                block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """All documents with ``mix_slot`` (their block's place) and ``mix_offset`` (place in the block), in mixed order.

    Up to any slot, each source that still has documents is within one block of its target.  A null source is a source of
    its own, and so is an empty one.  Sources without a positive weight are an error.  Repeated rows count as documents, and
    every row is returned exactly once.  Columns of the input named like an output column are replaced.  Blocks hold
    ``block_documents`` documents, or as many as leave ``MOST_BLOCKS`` blocks; the Spark driver keeps a list of blocks.
    """
    docs = docs.drop("mix_slot", "mix_offset")
    sizes = {s: n for s, n in docs.groupBy("source").count().collect()}
    if lacking := [s for s in sizes if weights.get(s, 0) <= 0]:
        raise ValueError(f"no positive weight for sources {lacking[:5]}")
    block_documents = max(block_documents, ceil(sum(sizes.values()) / MOST_BLOCKS))
    slots = spark.createDataFrame(schedule({s: ceil(n / block_documents) for s, n in sizes.items()}, weights) if sizes else [],
                                  "_source string, _block long, _slot long")
    name = lambda source: F.coalesce(F.concat(F.lit("="), source), F.lit(""))  # never null
    ranked = rank_within(docs.withColumn("_name", name("source")), ["_name"], ["doc_id"], "_rank")
    same = (F.col("_name") == name("_source")) & (F.floor(F.col("_rank") / block_documents) == F.col("_block"))
    placed = ranked.join(F.broadcast(slots), same)
    return (placed.select(*docs.columns, F.col("_slot").alias("mix_slot"), (F.col("_rank") % block_documents).alias("mix_offset"))
            .repartitionByRange("mix_slot", "mix_offset").sortWithinPartitions("mix_slot", "mix_offset"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents interleaved by source, small sources weighted up."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(spark, docs, size_weights(docs))
