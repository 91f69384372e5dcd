"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other.  Each model sees the words of a text, their
beginnings, which inflected forms share, and the probabilities of the categories before.  It is trained on out-of-fold
predictions of those, so it learns how far they can be trusted on new texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.storage import WorkFolder

TRAINING_DOCUMENTS = 20_000
VOCABULARY = 1000
FOLDS = 5
#: Letters of the word beginnings that are features.
BEGINNINGS = range(4, 8)
TERM = re.compile(r"[^\W_]+")


def terms(text: str | None) -> set[str]:
    """Distinct words of a text in lower case, without punctuation, and their beginnings, marked by a star."""
    words = set(TERM.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in BEGINNINGS))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton steps; the last one is the intercept, which is free."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def fit_chain(features: list[list[list[int]]], sizes: list[int], labels: np.ndarray, folds: int = FOLDS) -> list[np.ndarray]:
    """Weights for each column of ``labels``; later models have a feature for each earlier category.

    ``features`` has for each category the numbers, below its size, of the features that each text has.
    """
    chain, fold, before = [], np.arange(len(labels)) % folds, np.zeros((len(labels), 0), np.float32)
    for found, size, y in zip(features, sizes, labels.T):
        x = np.zeros((len(labels), size), np.float32)
        for i, own in enumerate(found):
            x[i, own] = 1
        x = np.column_stack([x, before])
        chain.append(fit_logistic(x, y))
        if len(chain) < len(sizes):
            honest = np.zeros(len(x), np.float32)
            for k in range(folds):
                honest[fold == k] = _probability(x[fold == k], fit_logistic(x[fold != k], y[fold != k]))
            before = np.column_stack([before, honest])
    return chain


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, categories: list[str],
                   training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id``, the probability ``p_<category>`` for each category, and ``toxic``: the last category is likelier than not.

    ``labels`` has ``doc_id`` and a 0/1 column for each category, in the order of the chain; rows with
    another value are ignored.  The models learn from about ``training_documents`` labelled documents, picked by a
    hash of their id, each from the ``VOCABULARY`` words and beginnings that tell its category best.  A null text counts
    as empty.  Without labelled documents all probabilities are one half and nothing is toxic.  Repeated rows are scored
    alike; other columns of ``docs`` are left out.
    """
    work = WorkFolder(spark, "toxicity")
    usable = labels.select("doc_id", *[F.col(c).cast("double") for c in categories]).where(" and ".join(f"{c} in (0, 1)" for c in categories))
    share = min(1.0, training_documents / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["doc_id"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_labels = defaultdict(Counter)
            for text, *own in zip(*(batch[c].to_pylist() for c in ["text", *categories])):
                by_labels[tuple(own)].update(terms(text))
            for own, counts in by_labels.items():
                n = np.array(list(counts.values()), float)
                yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *(pa.array(n * k) for k in (1, *own))], ["term", "n", *categories])

    known = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # about training_documents small rows
    known = work.store(known.select("text", *categories))
    totals = known.agg(F.count("*"), *[F.sum(c) for c in categories]).first()
    counts = known.mapInArrow(count, f"term string, n double, {', '.join(f'{c} double' for c in categories)}")
    counts = work.store(counts.groupBy("term").agg(*[F.sum(c).alias(c) for c in ["n", *categories]]).where("n >= 5"))
    places = []
    for c, s in zip(categories, totals[1:]):
        surprise = (F.col(c) - F.col("n") * ((s or 0) / max(1, totals[0]))) ** 2 / F.col("n")
        best = counts.orderBy(surprise.desc(), "term").limit(VOCABULARY).select("term").collect()
        places.append({r[0]: i for i, r in enumerate(best)})

    def numbers(text: str | None) -> list[list[int]]:
        """For each category, the numbers of its features that a text has."""
        own = terms(text)
        return [[place[t] for t in own & place.keys()] for place in places]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([numbers(t) for t in batch["text"].to_pylist()], pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([found, *[batch[c] for c in categories]], ["features", *categories])

    rows = known.mapInArrow(number, f"features array<array<int>>, {', '.join(f'{c} double' for c in categories)}").collect()
    sizes = [len(place) for place in places]
    chain = (fit_chain(list(zip(*(r[0] for r in rows))), sizes, np.array([r[1:] for r in rows])) if rows
             else [np.zeros(n + i + 1) for i, n in enumerate(sizes)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                before = []
                for found, n, w in zip(numbers(text.as_py()), sizes, chain):
                    before.append(1 / (1 + np.exp(-np.clip(w[found].sum() + np.dot(before, w[n:-1]) + w[-1], -30, 30))))
                out.append(before)
            columns = np.array(out).reshape(-1, len(categories)).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", *[f"p_{c}" for c in categories]])

    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id long, {', '.join(f'p_{c} double' for c in categories)}")
    return scored.withColumn("toxic", F.col(f"p_{categories[-1]}") > 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; whether a text is sound prose comes first in the chain."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_toxicity(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), labels, ["quality", "toxic"])
