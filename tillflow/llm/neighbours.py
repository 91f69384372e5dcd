"""Approximate nearest neighbours by counting collisions on single projections.

Each vector has one place on each of many random lines.  A window around the query's
place widens on all lines at once (virtual rehashing: a wider window stands for a
coarser hash); vectors that fall into enough windows are compared with the query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = "query_id long, vec_id long, score double"
PROJECTIONS = 96
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 8192
#: Windows begin and end at places on a line between which lie so many vectors; a window grows by so much at a time.
PLACES_APART, GROWTH = 64, 1.25
QUERIES_AT_ONCE = 256


class Lines:
    """The vectors of a block in order on each line, with the set of those before every ``PLACES_APART``-th place, as bits."""

    def __init__(self, places: np.ndarray):
        rows, size = np.arange(len(places)), -(-len(places) // 64) * 8
        order, steps = places.argsort(axis=0).T, -(-len(places) // PLACES_APART) + 1
        self.places, self.before = np.take_along_axis(places.T, order, axis=1), np.zeros((len(order), steps, size), np.uint8)
        for line, row in enumerate(order):
            byte = (rows // PLACES_APART + 1) * size + row // 8  # a vector belongs to all sets from the next place on
            bits = np.bincount(byte, 1 << (7 - row % 8), minlength=steps * size).astype(np.uint8)
            np.bitwise_or.accumulate(bits.reshape(steps, size), axis=0, out=self.before[line])
        self.before = self.before.view(np.uint64)

    def windows(self, queries: np.ndarray, width: float) -> Iterator[np.ndarray]:
        """For one line after the other, the set of vectors within ``width`` of each query, rounded to the next places."""
        for line, (places, before) in enumerate(zip(self.places, self.before)):
            low, high = np.searchsorted(places, queries[:, line] - width), np.searchsorted(places, queries[:, line] + width, "right")
            yield before[-(-high // PLACES_APART)] ^ before[low // PLACES_APART]


def held_by_at_least(sets: Iterable[np.ndarray], threshold: int, most: int) -> np.ndarray:
    """The members of at least ``threshold`` of at most ``most`` sets of bits, which are counted as binary numbers side by side."""
    top, levels, full = most.bit_length(), None, None
    for s in sets:
        if levels is None:  # counting starts so far below a power of two that the threshold reaches it
            full = np.full_like(s, np.iinfo(np.uint64).max)
            levels = [[full] if ((1 << top) - threshold) >> i & 1 else [] for i in range(top)] + [[], []]
        level = 0
        levels[0].append(s)
        while len(levels[level]) == 3:
            x, y, z = levels[level]
            either = x ^ y
            levels[level] = [either ^ z]
            levels[level + 1].append((x & y) | (either & z))
            level += 1
    for level in range(top):
        while len(levels[level]) > 1:
            x, y = levels[level].pop(), levels[level].pop()
            levels[level].append(x ^ y)
            levels[level + 1].append(x & y)
    return np.bitwise_or.reduce(levels[top]) if levels[top] else full & np.uint64(0)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 projections: int = PROJECTIONS, share: float = 0.3) -> pd.DataFrame:
    """The ``k`` rows with the largest inner product found for each query, its own row left out.

    Windows widen until ``share`` of the rows (10 ``k`` at least) collide on a third of the lines.
    An added component gives all vectors one length, so that a larger inner product means a shorter distance.
    """
    lines = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, projections))
    largest = np.abs(vectors).max()
    scaled = vectors / largest  # squares of very large components would be infinite
    squares = np.einsum("ij,ij->i", scaled, scaled)
    placed = np.column_stack([scaled, np.sqrt(np.maximum(squares.max() - squares, 0))]) @ lines
    index, enough = Lines(placed), min(len(ids), max(10 * k, int(share * len(ids))))
    directions = queries / np.abs(queries).max(axis=1, keepdims=True)
    directions *= np.sqrt(squares.max() / np.einsum("ij,ij->i", directions, directions))[:, None]
    at, out = directions @ lines[:-1], []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(start, start + QUERIES_AT_ONCE)
        left, width = np.arange(len(at[part])), placed.std() * 0.6 + 1e-12
        near = np.zeros((len(left), len(ids)), bool)
        while len(left):
            found = held_by_at_least(index.windows(at[part][left], width), -(-projections // 3), projections)
            near[left] = np.unpackbits(found.view(np.uint8), axis=1, count=len(ids)).view(bool)
            left, width = left[near[left].sum(axis=1) < enough], width * GROWTH
        near &= ids != query_ids[part, None]
        # whole blocks are multiplied faster than rows are picked; only rows that collide count
        with np.errstate(over="ignore", invalid="ignore"):
            order = np.where(near, directions[part] @ scaled.T, -np.inf)
            last = np.partition(order, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            enter = near & (order >= last[:, None] - 1e-9 * squares.max())  # all ties for the last place
            for query_id, query, own in zip(query_ids[part], queries[part], enter):
                rows = np.flatnonzero(own)
                scores = np.einsum("ij,j->i", vectors[rows], query)
                rows, scores = (x[np.lexsort((ids[rows], -scores))[:k]] for x in (rows, scores))
                out.append((np.full(len(rows), query_id), ids[rows], scores))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))


def _searcher(k: int) -> Callable:
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"]).astype(float),
                            queries["vec_id"].to_numpy(), np.stack(queries["embedding"]).astype(float), k)

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` largest inner products found for each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are left out.  Blocks of queries
    meet blocks of vectors, each pair of blocks in a task of its own, and the best of all blocks
    are ranked.  Ties go to the smaller ``vec_id``.  Vectors that are null, all zero or hold a null or
    non-finite component take no part, and vectors of different lengths never meet.
    """
    def usable(df: DataFrame) -> DataFrame:
        bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select("vec_id", "embedding", F.size("embedding").alias("_size")).where(
            F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))

    vectors, queries = usable(vectors), usable(queries)
    rows, columns = (max(1, -(-df.count() // n)) for df, n in ((vectors, BLOCK_VECTORS), (queries, BLOCK_QUERIES)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("_row", own(rows)).withColumn("_column", every(columns)).groupBy("_size", "_row", "_column")
    right = queries.withColumn("_column", own(columns)).withColumn("_row", every(rows)).groupBy("_size", "_row", "_column")
    found = left.cogroup(right).applyInPandas(_searcher(k), NEIGHBOURS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
