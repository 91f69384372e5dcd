"""Tables that keep every version of a row with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.load import REPLACE

VALIDITY = ["valid_from", "valid_to", "is_current"]


def version_changes(history: DataFrame, source: DataFrame, key: str, run_at) -> DataFrame:
    """The versions to close and to open so that the open ones hold exactly the rows of ``source``.

    Rows are compared over all columns of ``source``, where null equals null and NaN equals NaN.  A row that is gone or
    differs closes at ``run_at``; one that is new or differs opens then.  What is equal appears in neither.
    """
    now, columns = F.lit(str(run_at)).cast("timestamp_ntz"), source.columns
    row = F.struct(*columns)
    stored = history.where("is_current").select(F.col(key).alias("_stored"), row.alias("_old"), "valid_from")
    pairs = source.select(F.col(key).alias("_source"), row.alias("_new")).join(stored, F.col("_source") == F.col("_stored"), "full")
    changed = pairs.where(~F.col("_old").eqNullSafe(F.col("_new")))
    version = lambda values, since, until: F.when(values.isNotNull(), F.struct(
        values.alias("row"), since.alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current")))
    closed = version(F.col("_old"), F.col("valid_from"), now)
    opened = version(F.col("_new"), now, F.lit(None).cast("timestamp_ntz"))
    return changed.select(F.explode(F.array_compact(F.array(closed, opened))).alias("v")).select("v.row.*", *[f"v.{c}" for c in VALIDITY])


def keep_history(table, source: DataFrame, key: str, run_at) -> int:
    """Bring a stored history up to ``source``; return how many versions were closed or opened.

    The table's keys are ``key`` and ``valid_from``, so a version that closes replaces its open self.  A repeated run
    finds nothing to change, and one that broke off is completed by running it again.
    """
    return table.load(version_changes(table.read(), source, key, run_at), REPLACE)
