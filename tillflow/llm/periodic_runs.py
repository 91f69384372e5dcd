"""Find stretches of a text that repeat the same few words over and over, and collapse them to one repetition.

In a run that holds a period several times, each word occurs as often.  So words that are rarer in a stretch of text
lie in no run of it and split it; what is left is counted anew until no word is too rare.  Few texts have anything left
then, and only there are words compared with those a fixed lag behind, one lag after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])
PERIODS, LEAST_WORDS = 4, 6
#: Texts are worked on in groups of so many rows.
ROWS_AT_ONCE = 500


def frequent_stretches(codes: np.ndarray, repeats: int, least: int) -> list[tuple[int, int]]:
    """Starts and ends of the stretches of ``least`` words or more in which every word occurs ``repeats`` times."""
    open_, settled = [(0, len(codes))], []
    while open_:
        start, end = open_.pop()
        _, kinds, counts = np.unique(codes[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[kinds] < repeats)
        if not len(rare):
            settled.append((start, end))
            continue
        starts, ends = np.append(start, start + rare + 1), np.append(start + rare, end)
        long = ends - starts >= least
        open_ += zip(starts[long].tolist(), ends[long].tolist())
    return settled


def equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two arrays share from their start on."""
    done, size = 0, 64
    while True:
        differ = a[done:done + size] != b[done:done + size]
        if differ.any():
            return done + int(differ.argmax())
        done += len(differ)
        if len(differ) < size:
            return done
        size *= 2


def runs_by_lag(codes: np.ndarray, periods: int, least: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of all maximal runs that hold their period ``periods`` times.

    A run with period q covers ``periods`` places that are multiples of q, so only those are compared at first.  A run
    also has the multiples of its period; places inside runs known for a smaller one are passed over.
    """
    found, known = {}, []
    for lag in range(1, len(codes) // periods + 1):
        probes = codes[::lag]
        same = probes[1:] == probes[:-1]
        hits = same[:len(same) - periods + 2].copy()
        for k in range(1, periods - 1):
            hits &= same[k:k + len(hits)]
        span = (periods - 1) * lag
        known = [r for r in known if r[1] > span]
        for start, length, period in known:
            if lag % period == 0:
                hits[-(-start // lag):(start + length - 1 - span) // lag + 1] = False
        passed = 0
        for at in (np.flatnonzero(hits) * lag).tolist():
            if at < passed:
                continue
            ahead = equal_ahead(codes[at:len(codes) - lag], codes[at + lag:])
            start = at - equal_ahead(codes[:at][::-1], codes[lag:at + lag][::-1])
            passed = at + ahead
            length = passed + lag - start
            if length >= max(least, periods * lag) and (start, length) not in found:
                found[start, length] = lag
                known.append((start, length, lag))
    return [(*place, lag) for place, lag in found.items()]


def word_runs(words: list[bytes], periods: int = PERIODS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs among ``words``, by start and period."""
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    return sorted((start + a, length, period) for start, end in frequent_stretches(codes, periods, least)
                  for a, length, period in runs_by_lag(codes[start:end], periods, least))


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run contains after its first period."""
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [words[i] for i in np.flatnonzero(steps.cumsum()[:-1] == 0)]


def collapse_runs(docs: DataFrame, periods: int = PERIODS, least_words: int = LEAST_WORDS) -> DataFrame:
    """All rows with ``runs`` (start, length and period, in words from 0) and ``collapsed``, the text without repetitions.

    A run is a stretch of words in which those one period apart are the same, that holds its smallest period ``periods``
    times and ``least_words`` words, and that no neighbouring word continues.  Runs come by start, then period.  Words end
    at ASCII white space; ``collapsed`` joins them by single spaces, without those that only repeat a run's first period.
    Null and empty texts have no runs and become empty.  Repeated rows are treated alike, whatever their ids; columns
    named ``runs`` or ``collapsed`` are replaced and all others kept.
    """
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType(docs.schema.fields + [T.StructField("runs", T.ArrayType(RUN, False)), T.StructField("collapsed", T.StringType())])
    run_type = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), ROWS_AT_ONCE):
                part, runs, collapsed = batch.slice(k, ROWS_AT_ONCE), [], []
                for text in part["text"].cast(pa.binary()):
                    words = (text.as_py() or b"").split()
                    own = word_runs(words, periods, least_words)
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in own])
                    collapsed.append(b" ".join(without_repetitions(words, own) if own else words))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(runs, run_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                                 [*part.schema.names, "runs", "collapsed"])

    return docs.mapInArrow(collapse, schema)
