"""Relational helpers: latest version per key, projections and renames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: A sort or an aggregate over so many narrow rows takes a few hundred MB.
ROWS_PER_TASK = 1_000_000


def dealt_by_key(*tables: tuple[DataFrame, str]) -> list[DataFrame]:
    """Tables to be joined by these keys, dealt out alike to so many tasks that none holds more as the tables grow."""
    least = tables[0][0].sparkSession.sparkContext.defaultParallelism
    tasks = max(least, *[-(-df.count() // ROWS_PER_TASK) for df, _ in tables])
    return [df.repartition(tasks, key) for df, key in tables]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (NULL lowest).

    Implemented as the greatest struct per key, an aggregate with a partial
    (map-side) step, so a key with many versions never lands in one task as a
    whole sorted group.  Remaining columns break ties, which makes the pick
    deterministic.  Maps have no order, so rows with maps travel beside it.
    """
    others = [c for c in df.columns if c not in keys]
    if not any("map<" in df.schema[c].dataType.simpleString() for c in others):
        best = F.max(F.struct(*[o.alias(f"__order_{i}") for i, o in enumerate(order)], *[F.col(c) for c in others]))
        return df.groupBy(*keys).agg(best.alias("__row")).select(*[c if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns])
    ordering = F.struct(*[o for o in order], *[F.col(c) for c in others
                                               if not isinstance(df.schema[c].dataType, (T.MapType,))])
    payload = F.struct(*[F.col(c) for c in others])
    picked = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)


def select_rename(df: DataFrame, mapping: dict[str, str], missing_type: T.DataType = T.StringType()) -> DataFrame:
    """Project and rename by a map (old -> new), in map order.

    A mapped field the table does not have becomes a NULL column, as a
    schemaless collection would give.
    """
    have = {c.lower(): c for c in df.columns}
    cols = []
    for old, new in mapping.items():
        if old.lower() in have:
            cols.append(F.col(have[old.lower()]).alias(new))
        else:
            cols.append(F.lit(None).cast(missing_type).alias(new))
    return df.select(*cols)


def project_document(df: DataFrame, projection: dict[str, int] | list[str], id_col: str = "_id") -> DataFrame:
    """Keep (1) or remove (0) fields by a projection map; the id field is always kept unless removed."""
    if isinstance(projection, (list, tuple)):
        projection = {c: 1 for c in projection}
    include = [c for c, v in projection.items() if v]
    exclude = [c for c, v in projection.items() if not v]
    if include and exclude and set(exclude) != {id_col}:
        raise ValueError("a projection either includes or excludes fields")
    if include:
        keep = ([id_col] if id_col not in exclude and id_col in df.columns else []) + \
               [c for c in include if c != id_col and c in df.columns]
        return df.select(*keep)
    return df.drop(*exclude)


def align_to_target(batch: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Lay a batch out like the target: same column order and types, absent columns NULL.

    Columns match by name, case-insensitively; batch columns the target lacks
    are dropped.  Casts are ANSI casts, so a value that does not fit fails.
    """
    have = {c.lower(): c for c in batch.columns}
    cols = []
    for field in target_schema.fields:
        src = have.get(field.name.lower())
        value = F.col(src).cast(field.dataType) if src else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return batch.select(*cols)


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove the listed columns (names not present are ignored)."""
    return df.drop(*cols)
