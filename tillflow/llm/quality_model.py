"""Quality classifier: a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.quality_rules import text_statistics
from tillflow.llm.storage import WorkFolder


@dataclass
class Discriminant:
    """Two Gaussian classes, held as mean, inverse Cholesky factor of the covariance and log weight."""

    classes: list[tuple[np.ndarray, np.ndarray, float]]
    share: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        if not self.classes:
            return np.full(len(x), self.share)
        low, high = (weight - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1) for mean, factor, weight in self.classes)
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def fit_discriminant(moments: dict[int, tuple[int, np.ndarray, np.ndarray]], shrink: float = 0.1) -> Discriminant:
    """Fit from each class's row count, mean and second moments.

    Class covariances are drawn towards the pooled one by ``shrink``, and that towards its
    diagonal.  With fewer than two rows of a class, all scores are the smoothed share of class 1.
    """
    n = {c: moments[c][0] if c in moments else 0 for c in (0, 1)}
    share = (n[1] + 1) / (n[0] + n[1] + 2)
    if min(n.values()) < 2:
        return Discriminant([], share)
    own = {c: second - np.outer(mean, mean) for c, (_, mean, second) in moments.items()}
    pooled = sum(n[c] * own[c] for c in own) / sum(n.values())
    pooled = 0.9 * pooled + 0.1 * np.diag(np.diag(pooled)) + 1e-4 * np.eye(len(pooled))
    classes = []
    for c in (0, 1):
        factor = np.linalg.cholesky((1 - shrink) * own[c] + shrink * pooled)
        classes.append((moments[c][1], np.linalg.inv(factor), float(np.log(n[c] / sum(n.values())) - np.log(np.diag(factor)).sum())))
    return Discriminant(classes, share)


def document_features(docs: DataFrame, *keep: str) -> DataFrame:
    """``features`` of whole texts: statistics, transformed to be closer to normal.  All are finite, for empty texts too."""
    text = F.coalesce("text", F.lit(""))
    more = docs.select(*keep, "text", F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("_upper"),
                       (F.length(text) - F.length(F.translate(text, "!?", ""))).alias("_marks"),
                       F.size(F.array_distinct(F.split(text, r"[ \t-\r]+"))).alias("_distinct"))
    s = text_statistics(more, *keep, "_upper", "_marks", "_distinct")
    share = lambda a, b: F.sqrt(F.col(a) / F.greatest(F.col(b), F.lit(1)))
    features = [F.log1p("n_words"), F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))), share("n_symbols", "word_chars"),
                share("_upper", "word_chars"), share("_marks", "word_chars"), share("n_dup_lines", "n_lines"),
                share("n_repeat_words", "n_words"), F.log1p("_distinct") / F.log1p(F.col("n_words") + 1), share("n_stop_words", "_distinct")]
    return s.select(*keep, F.array(*[f.cast("double") for f in features]).alias("features"))


def class_moments(rows: DataFrame, label: str) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Row count, mean and mean outer product of ``features`` for the labels 0 and 1."""
    k = len((rows.select("features").first() or [[]])[0])
    x = [F.col("features")[i] for i in range(k)]
    found = rows.where(F.col(label).isin(0, 1)).groupBy(label).agg(
        F.count("*"), *[F.avg(a) for a in x], *[F.avg(x[i] * x[j]) for i in range(k) for j in range(k)]).collect()
    return {r[0]: (r[1], np.array(r[2:2 + k]), np.array(r[2 + k:]).reshape(k, k)) for r in found}


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` for each row.

    Labels (``doc_id``, ``quality``) are learnt from except for the third of documents whose
    ``held_out`` is true, by a checksum of the id.  Labels other than 0 and 1 are ignored, and so is a null
    ``doc_id``.  Repeated rows are scored alike; columns other than ``doc_id`` and ``text`` are left out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    features = WorkFolder(spark, "quality_model").store(document_features(docs, "doc_id").withColumn("held_out", held_out))
    known = features.where(~F.col("held_out")).join(labels.select("doc_id", "quality"), "doc_id")
    model = fit_discriminant(class_moments(known, "quality"))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(x)) if len(x) else [], dtype=float)

    scored = features.select("doc_id", "held_out", score("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
