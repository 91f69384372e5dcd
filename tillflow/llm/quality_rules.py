"""Rule-based quality filter: a table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
#: Common function words of English, French, German and Spanish.
STOP_WORDS = [
    "a", "and", "are", "as", "by", "for", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "with",
    "au", "avec", "ce", "dans", "des", "du", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "al", "con", "del", "el", "en", "los", "las", "no", "para", "por", "se", "su", "una", "de", "y",
]
#: Rule, measure, what it is divided by (None: taken as it is), least and most allowed.
THRESHOLDS = [
    ("word_length", "word_chars", "n_words", 2.0, 15.0),
    ("symbols", "n_symbols", "n_words", None, 0.3),
    ("stop_words", "n_stop_words", None, 2, None),
    ("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
]


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more in the list."""
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))

    def covered(found: Column) -> Column:
        steps = F.transform(found, lambda at, k: F.coalesce(F.least(F.get(found, k + 1) - at, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def positions(ordered: Column) -> Column:
        same = lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False))
        found = F.filter(ordered, lambda x, k: same(x, F.get(ordered, k + 1)) | (k > 0) & same(x, F.get(ordered, F.greatest(k - 1, F.lit(0)))))
        return F.array_sort(F.transform(found, lambda x: x["at"]))

    def count(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, at: F.struct(x.alias("hash"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_with(_with(ordered, positions), covered))

    return F.when(F.size(words) <= width, 0).otherwise(_with(hashes, count)).cast("long")


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts of words, symbols, lines and repetitions in whole texts, beside the columns to ``keep``."""
    text = F.coalesce("text", F.lit(""))
    without = lambda t, chars: F.translate(t, chars, "")
    lines = F.filter(F.split("_text", "\n"), lambda x: F.length(without(x, WHITE)) > 0)
    parts = (docs.select(*keep, text.alias("_text"))
             .select("*", F.array_remove(F.split("_text", r"[ \t-\r]+"), "").alias("_words"), lines.alias("_lines")))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return parts.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(without("_text", WHITE)).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(without("_text", SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("_words")).alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.size(F.array_intersect(F.transform("_words", F.lower), stop)).cast("long").alias("n_stop_words"))


def compile_rules(thresholds: list[tuple] = THRESHOLDS) -> Column:
    """One condition for a whole table of thresholds."""
    def passes(measure: str, per: str | None, least: float | None, most: float | None) -> Column:
        bound = lambda x: F.lit(x) * (F.col(per) if per else F.lit(1))
        checks = [F.col(measure) >= bound(least)] * (least is not None) + [F.col(measure) <= bound(most)] * (most is not None)
        return reduce(Column.__and__, checks)

    return reduce(Column.__and__, (passes(*rule[1:]) for rule in thresholds))


def apply_rules(docs: DataFrame, thresholds: list[tuple] = THRESHOLDS) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` (too short or too repetitive) and ``kept`` for each row.

    A null text counts as empty and fails.  Repeated rows give repeated results; other columns are left out.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return text_statistics(docs, "doc_id").select("*", failed.alias("base_failed"), (~failed & compile_rules(thresholds)).alias("kept"))


def rule_filtered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of the quality rules for all documents."""
    return apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
