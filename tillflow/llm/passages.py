"""Find passages that occur earlier in the corpus, by hashes of their lines and clauses.

Texts are divided into lines, and these into clauses at punctuation.  Units alike but for case and white space are grouped
over the whole corpus, and the earliest of them counts as the original.  From each later one the two texts are compared
word by word in both directions, so passages are found from their first word to their last, also where they start or
end inside a unit.  Whole copies of a document are told by one hash and need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.near_duplicates import _BASE, _BASE_INVERSE, _mix, _powers
from tillflow.llm.periodic_runs import equal_ahead
from tillflow.llm.storage import WorkFolder

LEAST_WORDS = 25
#: Lines and clauses of fewer words say little about where they come from.
UNIT_WORDS = 4
SKETCH = "doc_id long, whole long, words int, start int, end int, units array<struct<at:int,hash:long>>"
MATCHES = "doc_id long, at int, until int, start int, end int, first_doc_id long"
UNITS = pa.list_(pa.struct([("at", pa.int32()), ("hash", pa.int64())]))
#: An original is compared with so many later documents in one task.
COPIES_AT_ONCE, ROWS_AT_ONCE = 2000, 200

_WHITE = np.zeros(0x3002, bool)
_WHITE[[i for i in range(0x3001) if chr(i).isspace()]] = True
_STOP = np.zeros(0x3002, bool)
_STOP[[ord(c) for c in ".!?"]] = True
_PAUSE = np.zeros(0x3002, bool)
_PAUSE[[ord(c) for c in ".!?,;:"]] = True


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in a text's code points; they end at white space and after full stops, ! and ?."""
    kinds = np.minimum(codes, 0x3001)
    inside, stop = np.concatenate(([False], ~_WHITE[kinds], [False])), np.concatenate(([False], _STOP[kinds], [False]))
    cut = stop[:-1] & ~stop[1:]
    return np.flatnonzero(inside[1:] & (~inside[:-1] | cut)), np.flatnonzero(inside[:-1] & (~inside[1:] | cut))


def _hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values from each start to its end."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(values))[:-1], dtype=np.uint64)))
    return _mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(values))[starts])


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, in lower case."""
    codes = _codes(text.lower())
    return _hashes(_mix(codes.astype(np.uint64) + np.uint64(1)), *word_spans(codes))


def units(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int = UNIT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of a text's lines and clauses, from its code points and its words' starts and ends."""
    lines = np.cumsum(codes == 10)
    new_line = lines[starts[1:]] != lines[ends[:-1] - 1]
    found = []
    for ended in (new_line, new_line | _PAUSE[np.minimum(codes[ends[:-1] - 1], 0x3001)]):
        at = np.append(0, np.flatnonzero(ended) + 1)
        found.append(np.stack([at, np.append(at[1:], len(starts))], axis=1))
    at, until = np.unique(np.concatenate(found), axis=0).T
    return at[until - at >= least], until[until - at >= least]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text a hash of all its words, their number and span, and its lines and clauses."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            text = text.as_py() or ""
            words = word_hashes(text)
            if not len(words):
                rows.append((None, 0, 0, 0, []))
                continue
            codes = _codes(text)
            starts, ends = word_spans(codes)
            at, until = units(codes, starts, ends)
            hashes = _hashes(words, at, until).view(np.int64)
            whole = _hashes(words, np.array([0]), np.array([len(words)])).view(np.int64)[0]
            rows.append((whole, len(words), starts[0], ends[-1], [{"at": a, "hash": h} for a, h in zip(at.tolist(), hashes.tolist())]))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.int32(), UNITS))]
        if rows:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "whole", "words", "start", "end", "units"])


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches around shared lines and clauses in which a text and an earlier one have the same words."""
    for batch in batches:
        for k in range(0, len(batch), ROWS_AT_ONCE):
            rows = []
            for r in batch.slice(k, ROWS_AT_ONCE).to_pylist():
                own, first = word_hashes(r["text"]), word_hashes(r["first_text"])
                starts, ends = word_spans(_codes(r["text"]))
                passed = {}  # by shift: where the last stretch ended
                for shift, a in sorted((s["shift"], s["at"]) for s in r["spots"]):
                    if a < passed.get(shift, 0):
                        continue
                    b = a - shift
                    at = a - equal_ahead(own[:a][::-1][:b], first[:b][::-1][:a])
                    n = min(len(own) - a, len(first) - b)
                    until = passed[shift] = a + equal_ahead(own[a:a + n], first[b:b + n])
                    if until > at:
                        rows.append((r["doc_id"], at, until, starts[at], ends[until - 1], r["first_doc_id"]))
            kinds = [{"long": pa.int64(), "int": pa.int32()}[f.split()[1]] for f in MATCHES.split(", ")]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [f.split()[0] for f in MATCHES.split(", ")])


def repeated_passages(spark: SparkSession, docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages to remove: ``doc_id``, ``start`` and ``end`` in the original text, ``words`` and ``first_doc_id``.

    A passage is a stretch of ``least_words`` words or more that is made up of pieces that occur earlier, by ``doc_id`` and
    place.  Each piece holds a whole line or clause of ``UNIT_WORDS`` words or more, and as many words around it as are the
    same at the unit's earliest place; a repetition without such a unit isn't found.  Case and white space don't count, and pieces less than
    ``least_words`` words apart in one document are no repetition.  ``first_doc_id`` is the smallest id among the documents that
    hold the pieces first.  Null and empty texts have no passages; a null ``doc_id`` is left out; of rows that
    share a ``doc_id`` one alone is looked at.  Other columns are left out.
    """
    work, docs = WorkFolder(spark, "passages"), docs.where("doc_id is not null").select("doc_id", "text")
    sketches = work.store(docs.mapInArrow(_sketches, SKETCH))
    originals = sketches.where("whole is not null").groupBy("whole").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("n")).where("n > 1")
    copies = work.store(sketches.join(originals, "whole").where("doc_id > first_doc_id").select(
        "doc_id", F.lit(0).alias("at"), F.col("words").alias("until"), "start", "end", "first_doc_id").dropDuplicates(["doc_id"]))
    placed = sketches.join(copies.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.inline("units"))
    place = F.struct("doc_id", "at")
    firsts = placed.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    shift = (F.col("at") - F.col("first.at")).alias("shift")
    again = placed.join(firsts, "hash").where((F.col("doc_id") != F.col("first.doc_id")) | (shift >= least_words))
    pairs = work.store(again.groupBy("doc_id", F.col("first.doc_id").alias("first_doc_id")).agg(F.collect_set(F.struct(shift, "at")).alias("spots")))
    parts = pairs.groupBy("first_doc_id").agg(F.ceil(F.count("*") / COPIES_AT_ONCE).cast("int").alias("parts"))
    texts = docs.where("text is not null").dropDuplicates(["doc_id"])
    first_texts = texts.withColumnsRenamed({"doc_id": "first_doc_id", "text": "first_text"}).join(parts, "first_doc_id").select(
        "first_doc_id", "first_text", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt = pairs.join(parts, "first_doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int")).drop("parts")
    pieces = dealt.join(first_texts, ["first_doc_id", "part"]).join(texts, "doc_id").mapInArrow(_extended, MATCHES).union(copies)
    in_order = Window.partitionBy("doc_id").orderBy("at", "until")
    begins = F.coalesce(F.col("at") > F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return pieces.withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(in_order)).groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("until") - F.min("at")).cast("long").alias("words"),
        F.min("first_doc_id").alias("first_doc_id")).where(F.col("words") >= least_words).drop("passage")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with ``passages`` cut from their texts; all columns and rows are kept."""
    spans = passages.groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    kept = F.transform(F.concat("_spans", F.array(F.struct(F.length("text").alias("start"), F.length("text").alias("end")))),
                       lambda s, i: F.col("text").substr(
                           F.when(i == 0, 0).otherwise(F.get("_spans", F.greatest(i - 1, F.lit(0)))["end"]) + 1,
                           s["start"] - F.when(i == 0, 0).otherwise(F.get("_spans", F.greatest(i - 1, F.lit(0)))["end"])))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return docs.join(spans, F.col("doc_id") == F.col("_id"), "left").select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat earlier ones, over all documents."""
    return repeated_passages(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
