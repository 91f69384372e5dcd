"""Pack documents into training sequences of a fixed number of tokens.

The plan is made from the number of pieces of each length, not from the pieces, so
it takes the same effort for any corpus.  Pieces then take the planned places by
their rank among those of their length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.ranks import rank_within
from tillflow.llm.storage import WorkFolder
from tillflow.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 2048
PIECES = "doc_id long, piece int, start long, length long, ids binary, window string"
PLACES = "window string, length long, first_rank long, n long, first_bin long, per_bin long, first_offset long, bins long"


def best_fit(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int, int]], int]:
    """Best fit, longest first, over counts of lengths; also returns the number of bins.

    A place (length, first_rank, n, first_bin, per_bin, first_offset) holds n pieces: each
    bin from ``first_bin`` on takes ``per_bin`` of them, one after the other from ``first_offset``.
    """
    places, levels, free, bins = [], [], {}, 0  # free: for each level of room, runs (first bin, number of bins)

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in free:
                insort(levels, room)
                free[room] = []
            free[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(levels, length)
            if at < len(levels):
                room = levels[at]
                first, n = free[room].pop()
                if not free[room]:
                    del free[room], levels[at]
            else:
                room, first, n = capacity, bins, -(-left // (capacity // length))
                bins += n
            each = min(room // length, left)  # a bin that took a piece is the tightest for the next one
            filled = min(n, left // each)
            places.append((length, rank, filled * each, first, each, capacity - room))
            put(room - each * length, first, filled)
            put(room, first + filled, n - filled)
            rank, left = rank + filled * each, left - filled * each
    return places, bins


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                 window: Column | None = None) -> DataFrame:
    """Pieces of at most ``capacity`` tokens with their ids (unsigned 32-bit little-endian), the end id after each document.

    A null or empty text has the end id alone.  ``window`` (text) is kept with each piece;
    other columns of ``docs`` are left out.
    """
    end, size = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                rows = [(doc_id, k // size, k // 4, len(piece) // 4, piece, own)
                        for doc_id, own, ids in zip(part["doc_id"].to_pylist(), part["window"].to_pylist(),
                                                    encoder.encode(part["text"].to_pylist()))
                        for whole in [ids + end] for k in range(0, len(whole), size) for piece in [whole[k:k + size]]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.string()))],
                    ["doc_id", "piece", "start", "length", "ids", "window"])

    return docs.select("doc_id", "text", (F.lit("") if window is None else window).alias("window")).mapInArrow(cut, PIECES)


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, window: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which have ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).

    Sequences hold pieces of one ``window`` (a text column) only and are numbered window by
    window, so a corpus in an intended order keeps it.  Repeated rows each get a place.
    Columns named like an output column are replaced.
    """
    pieces = WorkFolder(spark, "packing").store(pieces.drop("sequence_id", "offset", "_window").withColumn(
        "_window", F.coalesce(F.col(window), F.lit("")) if window else F.lit("")))

    def plan(counts: pd.DataFrame) -> pd.DataFrame:
        places, bins = best_fit(dict(zip(counts["length"].tolist(), counts["count"].tolist())), capacity)
        out = pd.DataFrame(places, columns=["length", "first_rank", "n", "first_bin", "per_bin", "first_offset"])
        return out.assign(window=counts["_window"].iloc[0], bins=bins)[[c.split()[0] for c in PLACES.split(", ")]]

    places = WorkFolder(spark, "packing").store(
        pieces.groupBy("_window", "length").count().groupBy("_window").applyInPandas(plan, PLACES))
    bins = places.groupBy("window").agg(F.max("bins").alias("n_bins"))
    earlier = Window.orderBy("window").rowsBetween(Window.unboundedPreceding, -1)
    bases = bins.select("window", F.coalesce(F.sum("n_bins").over(earlier), F.lit(0)).alias("base"))
    places = places.join(bases, "window").withColumnsRenamed({"length": "place_length", "window": "place_window"})
    ranked = rank_within(pieces, ["_window", "length"], ["doc_id", "piece"], "_rank")
    nth = F.col("_rank") - F.col("first_rank")
    placed = ranked.join(places, (F.col("_window") == F.col("place_window")) & (F.col("length") == F.col("place_length"))
                         & (nth >= 0) & (nth < F.col("n")))
    return placed.select(*[pieces[c] for c in pieces.columns if c != "_window"],
                         (F.col("base") + F.col("first_bin") + F.floor(nth / F.col("per_bin"))).alias("sequence_id"),
                         (F.col("first_offset") + nth % F.col("per_bin") * F.col("length")).alias("offset"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, window: Column | None = None) -> DataFrame:
    """Places of all documents' pieces, with a checksum of each piece's ids in place of the ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer, window=window)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "window")
    return pack_pieces(spark, digests, window="window").drop("window")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
