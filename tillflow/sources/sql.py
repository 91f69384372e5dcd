"""SQL sources: parallel JDBC extraction and parameterised Spark SQL with scoped settings."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.load import INSERT_IGNORE, REPLACE, UPSERT

UTC_SESSION = {"mysql": "SET time_zone = '+00:00'", "postgresql": "SET TIME ZONE 'UTC'"}


def read_sql_source(spark: SparkSession, url: str, query: str, user: str | None = None,
                    password: str | None = None, partition_column: str | None = None,
                    lower_bound=None, upper_bound=None, num_partitions: int = 1,
                    fetchsize: int = 10000, ensure_utc: bool = False, driver: str | None = None) -> DataFrame:
    """Read a query's rows over JDBC, split into ``num_partitions`` range reads on ``partition_column``.

    With ``ensure_utc`` every connection first sets its session time zone to
    UTC, so database-side time functions agree across executors.
    """
    options = {"url": url, "fetchsize": str(fetchsize), "user": user, "password": password, "driver": driver}
    if partition_column:  # Spark splits a table expression, not a query
        options |= {"dbtable": f"({query}) AS src", "partitionColumn": partition_column, "lowerBound": str(lower_bound),
                    "upperBound": str(upper_bound), "numPartitions": str(num_partitions)}
    else:
        options["query"] = query
    if ensure_utc and url.startswith("jdbc:"):
        options["sessionInitStatement"] = UTC_SESSION.get(url.split(":")[1])
    return spark.read.format("jdbc").options(**{k: v for k, v in options.items() if v is not None}).load()


@contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str] | None):
    """Apply session settings for the duration of a block, then restore the previous values."""
    settings = settings or {}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_parameterized_sql(spark: SparkSession, statements: str | list[str], parameters: dict | None = None,
                          settings: dict[str, str] | None = None,
                          handler: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
    """Run statements once each with bound named parameters under scoped settings.

    The last statement's result goes to ``handler`` (identity by default).
    Parameters are bound, never pasted into the text.
    """
    texts = [statements] if isinstance(statements, str) else list(statements)
    result = None
    with scoped_conf(spark, settings):
        for text in texts:
            result = spark.sql(text, args=parameters or None)
        if result is not None and handler is not None:
            result = handler(result)
        if result is not None and settings:
            # settings such as the time zone act when the plan runs, so bind the result now
            result = result.checkpoint()
    return result


def merge_statements(target: str, stage: str, columns: list[str], keys: list[str], mode: str = INSERT_IGNORE,
                     dialect: str = "postgresql") -> list[str]:
    """Statements that merge a staging table into ``target``, which has a unique index on ``keys``.

    ``ignore`` keeps rows whose key exists, ``upsert`` gives them the supplied columns, and ``replace``
    the whole new row, so that columns the batch lacks fall back to their default.
    """
    if mode not in (INSERT_IGNORE, UPSERT, REPLACE) or dialect not in UTC_SESSION:
        raise ValueError(f"cannot merge with mode {mode!r} into {dialect!r}")
    names, others = ", ".join(columns), [c for c in columns if c not in keys]
    insert = f"INTO {target} ({names}) SELECT {names} FROM {stage}"
    same = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    if dialect == "mysql":
        changes = ", ".join(f"{c} = VALUES({c})" for c in others)
        update = [f"INSERT {insert} ON DUPLICATE KEY UPDATE {changes}"] if others else [f"INSERT IGNORE {insert}"]
        return {INSERT_IGNORE: [f"INSERT IGNORE {insert}"], UPSERT: update, REPLACE: [f"REPLACE {insert}"]}[mode]
    conflict = f"INSERT {insert} ON CONFLICT ({', '.join(keys)}) DO "
    changes = "UPDATE SET " + ", ".join(f"{c} = EXCLUDED.{c}" for c in others) if others else "NOTHING"
    return {INSERT_IGNORE: [conflict + "NOTHING"], UPSERT: [conflict + changes],
            REPLACE: [f"DELETE FROM {target} t USING {stage} s WHERE {same}", f"INSERT {insert}"]}[mode]


def load_sql_staged(df: DataFrame, url: str, target: str, keys: list[str], user: str | None = None,
                    password: str | None = None, dialect: str = "postgresql", batchsize: int = 10000,
                    driver: str | None = None, mode: str = INSERT_IGNORE) -> None:
    """Bulk-load a batch into a staging table in parallel, merge it into ``target`` in one transaction, drop it.

    The merge runs inside the database, so no rows pass through the Spark
    driver; only the statement text does.  The staging table goes even if the load fails.
    """
    stage = f"{target}_stage_{uuid.uuid4().hex[:12]}"
    merge = merge_statements(target, stage, df.columns, keys, mode, dialect)
    props = {k: v for k, v in {"user": user, "password": password, "driver": driver}.items() if v}
    jvm = df.sparkSession.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, user, password) if user else \
        jvm.java.sql.DriverManager.getConnection(url)
    try:
        df.write.mode("errorifexists").option("batchsize", str(batchsize)).jdbc(url, stage, properties=props)
        conn.setAutoCommit(False)
        for text in merge:
            conn.createStatement().executeUpdate(text)
        conn.commit()
    except Exception:
        if not conn.getAutoCommit():
            conn.rollback()
        raise
    finally:
        conn.setAutoCommit(True)
        conn.createStatement().executeUpdate(f"DROP TABLE IF EXISTS {stage}")
        conn.close()
