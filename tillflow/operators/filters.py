"""Row filters: run windows, periods, validity rules and key sets."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.scalars import SALE_PURPOSES, VALID_STATUS


def _ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz") if not isinstance(value, Column) else value


def day_window(day, days: int = 1) -> tuple[str, str]:
    """Local window of a business date: ``[day 00:00, day+days 00:00]``."""
    d = dt.date.fromisoformat(str(day))
    return f"{d} 00:00:00", f"{d + dt.timedelta(days=days)} 00:00:00"


def in_window(ts: Column, start, end, closed: bool = True) -> Column:
    """``start <= ts <= end`` (closed), or ``start <= ts < end`` (half-open).

    A closed window puts a row at exactly the upper bound in two adjacent runs;
    the keyed load makes that harmless.  Backfills use the half-open form.
    """
    lo, hi = _ts(start), _ts(end)
    return (ts >= lo) & ((ts <= hi) if closed else (ts < hi))


def filter_interval(df: DataFrame, ts_col: str, start, end, closed: bool = True) -> DataFrame:
    """Rows whose ``ts_col`` lies in the window (closed or half-open)."""
    return df.where(in_window(F.col(ts_col), start, end, closed))


def filter_changed_any(df: DataFrame, ts_cols: list[str], start, end, zone_cast: str | None = None) -> DataFrame:
    """Rows where any listed time column lies in the closed window; no columns keeps all rows.

    ``zone_cast`` is the type the bounds are cast to (``timestamp`` for
    instants, ``timestamp_ntz`` for wall clocks).
    """
    if not ts_cols:
        return df
    cast = zone_cast or "timestamp_ntz"
    lo, hi = F.lit(str(start)).cast(cast), F.lit(str(end)).cast(cast)
    cond = reduce(or_, [F.coalesce(F.col(c).between(lo, hi), F.lit(False)) for c in ts_cols])
    return df.where(cond)


def valid_sale(status: str = VALID_STATUS, purposes=SALE_PURPOSES) -> Column:
    """Header rule shared by the marts: valid status and a sale or order purpose."""
    return (F.col("status") == F.lit(status)) & F.col("transaction_purpose").isin(*purposes)


def commission_eligible() -> Column:
    """Paid sales that are not split, or are the first payment of a split bill."""
    pisah, no_pay = F.col("transaction_pisah"), F.col("transaction_no_payment")
    split_first = F.coalesce((pisah == 1) & (no_pay <= 1), F.lit(False))
    not_split = F.coalesce(pisah != 1, F.lit(False)) | pisah.isNull()
    return F.col("transaction_tgl_payment").isNotNull() & (split_first | not_split)


def filter_by_keyset(df: DataFrame, keys: DataFrame, on: list[str] | dict[str, str],
                     connector: str = "OR") -> DataFrame:
    """Keep rows matching keys produced by an earlier step, as a semi join.

    ``on`` maps columns of ``df`` to columns of ``keys``.  With the ``OR``
    connector a row is kept once if any key matches; with ``AND`` a row is
    kept only if it matches every key row.
    """
    pairs = on.items() if isinstance(on, dict) else [(c, c) for c in on]
    renamed = keys.select(*[F.col(k).alias(f"__key_{i}") for i, (_, k) in enumerate(pairs)]).distinct()
    cond = reduce(lambda a, b: a & b,
                  [df[c] == renamed[f"__key_{i}"] for i, (c, _) in enumerate(pairs)])
    if connector.upper() in ("OR", ","):
        return df.join(renamed, cond, "left_semi")
    if connector.upper() == "AND":
        # every key must match the same row, so only a single distinct key tuple can keep rows
        single = renamed.limit(2).count() == 1
        return df.join(renamed, cond, "left_semi") if single else df.limit(0)
    raise ValueError(f"unknown connector {connector!r}")


def filter_period(df: DataFrame, date_col: str, kind: str, day) -> DataFrame:
    """Rows of one period: ``day`` (that date), ``month_to_date`` (first of the month to day) or ``year``."""
    d = F.lit(str(day)).cast("date")
    c = F.col(date_col)
    if kind == "day":
        return df.where(c == d)
    if kind == "month_to_date":
        return df.where(c.between(F.trunc(d, "month"), d))
    if kind == "year":
        return df.where(F.year(c) == F.year(d))
    raise ValueError(f"unknown period {kind!r}")
