"""Tax mart: the per-transaction tax fact and its daily, monthly and yearly rollups.

A line's tax terms count once per extension row of that line (a line with two
extensions counts twice).  Rather than materialising line x extension pairs,
extensions are counted per line first and each line's terms are weighted by
that count, which gives the same sums with one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.scalars import after_epoch, label_offset, tax_base_code
from tillflow.operators.filters import in_window, valid_sale
from tillflow.plans.sales import OUTLET, HeaderIds, _restrict, _struct, conform
from tillflow.schemas import MEASURE

FACT = "raw_mart_tax_report_"
MART = "mart_tax_report_"
MEASURES = ["transaction_value", "tax_value", "tax_product"]

_L, _I, _D = T.LongType(), T.IntegerType(), MEASURE
FACT_SCHEMA = _struct([(FACT + "id_transaction", _L), ("m_user_id_user", _L), ("m_cabang_id_cabang", _L),
                       (FACT + "datetime", T.StringType()), (FACT + "date", T.DateType()),
                       (FACT + "no_nota", T.StringType()), (FACT + "transaction_value", _D),
                       (FACT + "base_type", _L), (FACT + "tax_value", _D), (FACT + "tax_product", _D)])


def _mart(dims) -> T.StructType:
    return _struct([("m_user_id_user", _L), ("m_cabang_id_cabang", _L)] + [(MART + n, t) for n, t in dims]
                   + [(MART + m, _D) for m in MEASURES])


DAILY_SCHEMA = _mart([("date", T.DateType()), ("base_type", _L)])
MONTHLY_SCHEMA = _mart([("month", _I), ("year", _I), ("base_type", _L)])
YEARLY_SCHEMA = _mart([("year", _I), ("base_type", _L)])


def select_headers(header: DataFrame, start=None, end=None, closed: bool = True) -> DataFrame:
    """Valid, dated, unrefunded sales with a receipt (a NULL refund is excluded)."""
    h = header.where(valid_sale() & after_epoch(F.col("transaction_tgl"))
                     & (F.col("transaction_refund") == 0) & F.col("transaction_no_nota").isNotNull())
    if start is not None:
        h = h.where(in_window(F.col("transaction_tgl"), start, end, closed))
    return h


def line_tax(lines: DataFrame, extensions: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per transaction: whether any line has an extension, and pair-weighted tax sums."""
    lines = _restrict(lines, "transactions_id_transaction", ids)
    if isinstance(ids, HeaderIds):
        extensions = ids.restrict_by_line(extensions, lines)
    ext = (extensions.groupBy(F.col("transaction_detail_id_transaction_detail").alias("id_transaction_detail"))
           .agg(F.count(F.lit(1)).alias("n_ext")))
    pairs = lines.join(ext, "id_transaction_detail", "left")
    n_ext = F.coalesce(F.col("n_ext"), F.lit(0))
    weight = F.greatest(n_ext, F.lit(1))
    return (pairs.groupBy(F.col("transactions_id_transaction").alias("id_transaction"))
            .agg((F.sum(n_ext) > 0).alias("has_ext"),
                 F.sum(F.col("transaction_detail_total_pajak_produk") * weight).alias("line_tax"),
                 F.sum(F.col("transaction_detail_pajak_produk") * weight).alias("product_tax")))


def tax_fact(header: DataFrame, lines: DataFrame, extensions: DataFrame, start=None, end=None,
             closed: bool = True, restrict: bool | None = None) -> DataFrame:
    """One tax fact row per valid, unrefunded, receipted transaction."""
    h = select_headers(header, start, end, closed)
    narrow = (start is not None) if restrict is None else restrict
    ids = HeaderIds(h, with_range=start is not None or restrict is True) if narrow else None
    j = h.join(line_tax(lines, extensions, ids), "id_transaction", "left")
    has_ext = F.coalesce(F.col("has_ext"), F.lit(False))
    fact = j.select(
        F.col("id_transaction").alias(FACT + "id_transaction"), *OUTLET,
        label_offset(F.col("transaction_tgl")).alias(FACT + "datetime"),
        F.to_date("transaction_tgl").alias(FACT + "date"),
        F.col("transaction_no_nota").alias(FACT + "no_nota"),
        F.col("transaction_total").alias(FACT + "transaction_value"),
        tax_base_code(F.col("transaction_type_detail")).alias(FACT + "base_type"),
        F.when(has_ext, F.col("line_tax")).otherwise(F.col("transaction_tax_nominal")).alias(FACT + "tax_value"),
        F.coalesce(F.col("product_tax"), F.lit(0)).alias(FACT + "tax_product"),
    )
    return conform(fact, FACT_SCHEMA)


def _sums(src: str):
    return [F.sum(src + m).cast(MEASURE).alias(MART + m) for m in MEASURES]


def tax_daily(fact: DataFrame) -> DataFrame:
    """Transaction value, tax and product tax per outlet, date and tax base type."""
    return conform(fact.groupBy(*OUTLET, F.col(FACT + "date").alias(MART + "date"),
                                F.col(FACT + "base_type").alias(MART + "base_type")).agg(*_sums(FACT)), DAILY_SCHEMA)


def tax_monthly(daily: DataFrame) -> DataFrame:
    """Calendar-month sums of the daily tax mart."""
    d = F.col(MART + "date")
    return conform(daily.groupBy(*OUTLET, F.month(d).alias(MART + "month"), F.year(d).alias(MART + "year"),
                                 F.col(MART + "base_type")).agg(*_sums(MART)), MONTHLY_SCHEMA)


def tax_yearly(monthly: DataFrame) -> DataFrame:
    """Calendar-year sums of the monthly tax mart."""
    return conform(monthly.groupBy(*OUTLET, F.col(MART + "year"), F.col(MART + "base_type"))
                   .agg(*_sums(MART)), YEARLY_SCHEMA)


def tax_restatement(reported: DataFrame, changed: DataFrame, corrected: DataFrame) -> DataFrame:
    """Monthly figures per outlet before and after corrections, where they differ.

    ``reported`` has all tax facts as reported, ``changed`` the ids of the headers that changed since, and ``corrected`` the
    facts of those that are still valid.  The new figures are the old ones plus the difference the changed sales make.
    """
    month = [*OUTLET, F.year(FACT + "date").alias("year"), F.month(FACT + "date").alias("month")]
    names = ["receipts", *MEASURES]

    def figures(facts: DataFrame, sign: int) -> DataFrame:
        values = [F.lit(sign).cast("long").alias("receipts")]
        values += [(F.coalesce(FACT + m, F.lit(0)).cast("decimal(28,8)") * sign).cast("decimal(28,8)").alias(m) for m in MEASURES]
        return facts.select(*month, *values)

    sums = lambda prefix: [F.sum(n).cast("long" if n == "receipts" else MEASURE).alias(prefix + n) for n in names]
    keys = [*OUTLET, "year", "month"]
    withdrawn = reported.join(changed.select(F.col("id_transaction").alias(FACT + "id_transaction")), FACT + "id_transaction", "left_semi")
    change = figures(withdrawn, -1).union(figures(corrected, 1)).groupBy(*keys).agg(*sums("more_"))
    change = change.where(" or ".join(f"more_{n} != 0" for n in names))
    old = figures(reported, 1).groupBy(*keys).agg(*sums("old_"))
    zero = lambda n: F.coalesce("old_" + n, F.lit(0)).cast("long" if n == "receipts" else MEASURE)
    new = lambda n: (zero(n).cast("long" if n == "receipts" else "decimal(36,8)") + F.col("more_" + n)).cast("long" if n == "receipts" else MEASURE)
    return change.join(old, keys, "left").select(
        *keys, *[c for n in names for c in (zero(n).alias("old_" + n), new(n).alias("new_" + n))], F.col("more_tax_value").alias("tax_due"))
