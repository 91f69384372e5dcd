"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates, exact confirmation.

One hash of each shingle serves all places of a signature: the range of hashes is
cut into bins and each bin keeps its smallest hash; an empty bin borrows from a
full one in an order of its own (optimal densification).  Documents that agree on a
band of the signature share a bucket.  In each bucket a few documents are compared
with all others, among them the smallest id, which is most often the original.  Where a
bucket still holds several groups afterwards, all documents outside its largest group are
compared with the bucket in blocks, which return nothing but links.  So no link between
documents of one bucket is lost, and candidate pairs never grow with the square of a bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.components import components
from tillflow.llm.storage import WorkFolder

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
#: Documents of a bucket that are compared with all others; in buckets up to SMALL documents, each is.
STARS, SMALL = 4, 8
#: A block of a bucket has about so many documents and shingles at most.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1_000, 2_000_000
SKETCH = "doc_id long, n_shingles long, digest binary, bands array<long>"
SHINGLES = "node long, shingles array<long>"

_random = np.random.default_rng(20_240_101)
_LETTERS = _random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LENDERS = np.array([_random.permutation(BINS) for _ in range(BINS)])
_BAND_FACTORS = _random.integers(1, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)
_EDGES = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def shingle_hashes(text: str | None, width: int = 2) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``width`` words, A-Z in lower case.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    inside = np.concatenate(([False], ~_WHITE[data], [False]))
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = turns[::2], turns[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * _powers(_BASE, len(data) - 1), dtype=np.uint64)))
    words = _mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts])
    width = min(width, len(words))
    hashes = words[:len(words) - width + 1].copy()
    for k in range(1, width):
        hashes = _mix(hashes) + words[k:len(words) - width + 1 + k]
    return np.unique(_mix(hashes))


def band_hashes(hashes: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each band of the signature of sorted, non-empty shingle hashes."""
    first = np.searchsorted(hashes, _EDGES)
    full = first < np.append(first[1:], len(hashes))
    signature = hashes[np.minimum(first, len(hashes) - 1)]
    if not full.all():
        lenders = _LENDERS[np.arange(BINS), full[_LENDERS].argmax(axis=1)]
        signature = np.where(full, signature, signature[lenders])
    mixed = (_mix(signature.reshape(BANDS, ROWS)) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return _mix(mixed + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, bands = [], [], []
        for text in batch["text"]:
            hashes = shingle_hashes(text.as_py(), width)
            counts.append(len(hashes))
            digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
            bands.append(band_hashes(hashes) if len(hashes) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            sets = [shingle_hashes(t.as_py(), width).view(np.int64) for t in part["text"]]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _links(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The edges (a, b) whose shingle sets have a Jaccard similarity of at least ``percent`` / 100."""
    one, other = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    both = edges.join(one, "a").join(other, "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b").distinct()


def _block_links(block: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) from the rows that ask to the others: for each asking row, one link to each other group."""
    asks, node, group = (block[c].to_numpy() for c in ("asks", "node", "group"))
    sets = block["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy(zero_copy_only=False)
    codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    owners = np.repeat(np.arange(len(node)), sizes)
    answers = ~asks[owners]
    holders = owners[answers][np.argsort(codes[answers], kind="stable")]
    ends = np.cumsum(np.bincount(codes[answers], minlength=codes.max(initial=0) + 1))
    starts, last = np.append(0, ends[:-1]), np.cumsum(sizes)
    links = []
    for i in np.flatnonzero(asks):
        own = codes[last[i] - sizes[i]:last[i]]
        counts = ends[own] - starts[own]
        places = np.repeat(starts[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(holders[places], minlength=len(node))
        near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & ~asks & (group != group[i]))
        links += [(node[i], node[j]) for j in near[np.unique(group[near], return_index=True)[1]]]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _links_between_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents that share a bucket of ``members`` but no group of ``groups`` yet."""
    placed = members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    by_group = placed.groupBy("bucket", "group").agg(F.count("*").alias("rows"), F.sum("n").alias("n"))
    totals = by_group.groupBy("bucket").agg(
        F.sum("rows").alias("rows"), F.sum("n").alias("n"), F.max(F.struct("rows", "n", "group")).alias("main"))

    def blocks(rows: Column, n: Column) -> Column:
        return F.ceil(F.greatest(rows / BLOCK_DOCUMENTS, n / BLOCK_SHINGLES)).cast("long")

    mixed = totals.where(F.col("rows") > F.col("main.rows")).select(
        "bucket", F.col("main.group").alias("main"), blocks(F.col("rows"), F.col("n")).alias("answering"),
        blocks(F.col("rows") - F.col("main.rows"), F.col("n") - F.col("main.n")).alias("asking"))
    placed = placed.join(mixed, "bucket")

    def dealt(rows: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other."""
        return rows.select("bucket", "node", "group", F.lit(asks).alias("asks"), F.pmod(F.xxhash64("node"), F.col(own)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    sides = dealt(placed.where("group != main"), True, "asking", "answering").unionByName(
        dealt(placed, False, "answering", "asking"))
    return sides.join(sets, "node").groupBy("bucket", "asking", "answering").applyInArrow(
        lambda block: _block_links(block, percent), "a long, b long").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 80, width: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of shingles of ``width`` words have a similarity of at least
    ``percent`` / 100, and components follow links.  ``component_id`` is the smallest ``doc_id`` of
    the component, which alone is kept.  Null and empty texts are linked with nothing; rows with a
    null ``doc_id`` are kept with a null component; rows that share a ``doc_id`` count as one
    document.  Other columns are left out.
    """
    work = WorkFolder(spark, "near_duplicates")
    docs = docs.select("doc_id", "text")
    sketches = work.store(docs.mapInArrow(lambda batches: _sketches(batches, width), SKETCH))
    classes = work.store(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    members = classes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = work.store(members.join(shared, "bucket"))
    sets = work.store(docs.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
                      .mapInArrow(lambda batches: _shingle_sets(batches, width), SHINGLES))

    star = F.when(F.col("size") <= SMALL, F.col("node")).otherwise(F.pmod(F.xxhash64("node"), F.lit(STARS)))
    centres = members.groupBy("bucket", star.alias("star")).agg(F.min(F.struct("node", "n")).alias("centre"))
    edges = members.join(centres, "bucket").where(
        (F.col("node") != F.col("centre.node")) & (100 * F.least("n", "centre.n") >= percent * F.greatest("n", "centre.n"))
    ).select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct()
    groups = components(work, _links(edges, sets, percent))
    more = work.store(_links_between_groups(members.where(F.col("size") > SMALL), groups, sets, percent))
    if not more.isEmpty():
        groups = components(work, more.union(groups.select(F.col("node").alias("a"), F.col("group").alias("b"))))

    components_of = classes.join(groups, "node", "left").select("digest", F.coalesce("group", "node").alias("component_id"))
    linked = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return linked.join(components_of, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
