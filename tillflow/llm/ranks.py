"""Row numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_AT_ONCE = 20_000


def rank_within(df: DataFrame, keys: list[str], order: list[str], rank: str, counts_from: DataFrame | None = None) -> DataFrame:
    """Add ``rank``, a gapless number from 0 among the rows that share ``keys``.

    Each group is dealt into parts of about ``ROWS_AT_ONCE`` rows by a hash of the
    ``order`` columns.  Parts are counted first, so a row's rank is its number in its
    part plus the rows of the parts before.  The ranks are in no meaningful order.
    ``counts_from`` may give a narrower table with the same ``keys`` and ``order``.
    """
    source = df if counts_from is None else counts_from
    largest = source.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64(*order), F.lit(-(-largest // ROWS_AT_ONCE) or 1)).alias("_part")
    counts = source.select(*keys, part).groupBy(*keys, "_part").count()
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_part").alias("_base_part"),
                          F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    numbered = df.select("*", part).withColumn(
        "_row", F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)))
    same = F.col("_part") == F.col("_base_part")
    for i, k in enumerate(keys):
        # plain equality keeps the rows where they were numbered; for keys that may be null Spark would shuffle them again
        same &= F.col(k).eqNullSafe(F.col(f"_key{i}")) if df.schema[k].nullable else F.col(k) == F.col(f"_key{i}")
    return numbered.join(bases, same).select(*df.columns, (F.col("_base") + F.col("_row") - 1).alias(rank))
