"""Keyed load semantics as pure DataFrame functions.

Each takes the current target and a batch and returns the new target.  They
never collect rows: key matching is a sort-merge join, so the work is spread
over the cluster by key, and keys don't pass through the Spark driver.  ``tillflow.operators.store`` applies them to stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.relational import align_to_target, latest_per_key

APPEND, INSERT_IGNORE, UPSERT, REPLACE = "append", "ignore", "upsert", "replace"
MODES = (APPEND, INSERT_IGNORE, UPSERT, REPLACE)


class KeyRuleError(ValueError):
    """A batch breaks the key rules of its target."""


def check_keys(batch: DataFrame, keys: list[str], allow_repeats: bool = False) -> None:
    """Fail on a missing key column, a NULL key, or (unless allowed) a repeated key."""
    if not keys:
        raise KeyRuleError("a keyed load needs at least one key column")
    missing = [k for k in keys if k not in batch.columns]
    if missing:
        raise KeyRuleError(f"batch lacks key columns {missing}")
    any_null = F.col(keys[0]).isNull()
    for k in keys[1:]:
        any_null = any_null | F.col(k).isNull()
    if allow_repeats:
        if not batch.where(any_null).isEmpty():
            raise KeyRuleError(f"batch has NULL values in key {keys}")
        return
    # one aggregate (partial counts map-side) answers both questions
    counted = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    bad = counted.where(any_null | (F.col("__n") > 1)).limit(1).collect()
    if bad:
        if any(bad[0][k] is None for k in keys):
            raise KeyRuleError(f"batch has NULL values in key {keys}")
        raise KeyRuleError(f"batch repeats values of key {keys}")


def one_per_key(batch: DataFrame, keys: list[str], order: list[Column] | None) -> DataFrame:
    """Collapse repeated keys of a batch, keeping the row with the greatest ``order``."""
    if order is None:
        return batch
    return latest_per_key(batch, keys, order)


def load_append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Plain insert by column name; keys are not checked."""
    return target.unionByName(align_to_target(batch, target.schema))


def load_insert_ignore(target: DataFrame, batch: DataFrame, keys: list[str],
                       order: list[Column] | None = None) -> DataFrame:
    """Insert batch rows whose key the target lacks; existing target rows win."""
    fresh = one_per_key(align_to_target(batch, target.schema), keys, order)
    fresh = fresh.join(target.select(*keys).hint("merge"), keys, "left_anti")
    return target.unionByName(fresh)


def load_replace(target: DataFrame, batch: DataFrame, keys: list[str],
                 order: list[Column] | None = None) -> DataFrame:
    """A matched key's whole row is replaced; target columns the batch lacks become NULL."""
    rows = one_per_key(align_to_target(batch, target.schema), keys, order)
    kept = target.join(rows.select(*keys).hint("merge"), keys, "left_anti")
    return kept.unionByName(rows)


def load_upsert(target: DataFrame, batch: DataFrame, keys: list[str],
                order: list[Column] | None = None) -> DataFrame:
    """New keys are inserted; matched keys take every supplied column (NULLs too) and keep the rest.

    The batch's own columns decide what is supplied, so a NULL in the batch
    overwrites the stored value.
    """
    supplied = {c.lower() for c in batch.columns}
    keep = [c for c in target.columns if c.lower() not in supplied and c not in keys]
    rows = one_per_key(batch, keys, order)
    if keep:
        # a load that broke off may have left a moved key in two partitions; the kept columns are the same in both
        rows = rows.join(target.select(*keys, *keep).dropDuplicates(keys).hint("merge"), keys, "left")
    rows = align_to_target(rows, target.schema)
    kept = target.join(rows.select(*keys).hint("merge"), keys, "left_anti")
    return kept.unionByName(rows)


def apply_mode(mode: str, target: DataFrame, batch: DataFrame, keys: list[str] | None,
               order: list[Column] | None = None) -> DataFrame:
    """Apply the named load mode to a target and a batch."""
    if mode == APPEND:
        return load_append(target, batch)
    if mode == INSERT_IGNORE:
        return load_insert_ignore(target, batch, keys, order)
    if mode == UPSERT:
        return load_upsert(target, batch, keys, order)
    if mode == REPLACE:
        return load_replace(target, batch, keys, order)
    raise ValueError(f"unknown load mode {mode!r}; use one of {MODES}")
