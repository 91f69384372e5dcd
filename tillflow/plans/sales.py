"""Sales mart: the per-transaction sales fact and its hourly to yearly rollups.

The fact attaches four child tables to the header.  Each child is summed per
transaction on its own before the join, so children never multiply each
other, and the partial (map-side) aggregate shrinks each child before its
shuffle.  When the header is restricted (one run date, one merchant), the
children are first semi-joined to the surviving header ids, so a daily run
reads only that day's children instead of aggregating the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.cleanse import clean_by_regex
from tillflow.functions.scalars import CASH_METHOD, UNKNOWN_ORDER_TYPE, label_offset, non_empty
from tillflow.operators.filters import commission_eligible, in_window, valid_sale
from tillflow.schemas import MEASURE

FACT = "raw_mart_sales_dashboard_"
HOURLY = "mart_sales_dashboard_hourly_"
DAILY = "mart_sales_dashboard_daily_"
MONTHLY = "mart_sales_dashboard_monthly_"
YEARLY = "mart_sales_dashboard_yearly_"
OUTLET = ["m_user_id_user", "m_cabang_id_cabang"]
MEASURES = ["sales_value", "payment_value", "gross_value", "gross_sales", "product_qty",
            "transaction", "refund", "commission"]
CONTROL_RUNS = r"[\r\n\t]+"



def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_L, _I, _D = T.LongType(), T.IntegerType(), MEASURE
FACT_SCHEMA = _struct([(FACT + "id_transaction", _L), ("m_user_id_user", _L), ("m_cabang_id_cabang", _L),
                       (FACT + "is_refund", T.BooleanType()), (FACT + "datetime", T.StringType()),
                       (FACT + "date", T.DateType()), (FACT + "sales_value", _D), (FACT + "payment_value", _D),
                       (FACT + "gross_sales", _D), (FACT + "refund", _D), (FACT + "order_type", _I),
                       (FACT + "product", _D), (FACT + "hpp_product", _D), (FACT + "hpp_addon", _D),
                       (FACT + "mdr", _D), (FACT + "commission", _D), (FACT + "count_transaction", _I)])


def _mart_schema(prefix: str, dims) -> T.StructType:
    return _struct([("m_user_id_user", _L), ("m_cabang_id_cabang", _L)] + [(prefix + n, t) for n, t in dims]
                   + [(prefix + m, _L if m == "transaction" else _D) for m in MEASURES])


HOURLY_SCHEMA = _mart_schema(HOURLY, [("order_type", _I), ("hour", _I), ("date", T.DateType())])
DAILY_SCHEMA = _mart_schema(DAILY, [("order_type", _I), ("date", T.DateType())])
MONTHLY_SCHEMA = _mart_schema(MONTHLY, [("order_type", _I), ("month", _I), ("year", _I)])
YEARLY_SCHEMA = _mart_schema(YEARLY, [("order_type", _I), ("year", _I)])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in its order with its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _dec(c: Column) -> Column:
    return c.cast(MEASURE)


def _zero_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def select_headers(header: DataFrame, start=None, end=None, closed: bool = True,
                   merchant: int | None = None) -> DataFrame:
    """Valid sales and orders, optionally in a local window and for one merchant."""
    h = header.where(valid_sale())
    if start is not None:
        h = h.where(in_window(F.col("transaction_tgl"), start, end, closed))
    if merchant is not None:
        h = h.where(F.col("m_user_id_user") == F.lit(merchant))
    return h


class HeaderIds:
    """The ids of the selected headers, with their range.

    A run window selects transactions that arrived close together, and ids
    rise with arrival, so the id range turns into a pushed-down Parquet
    predicate that skips the row groups of other days before the semi join.
    Without a range whole child tables are matched.  A task then keeps its
    share of the ids in a hash table, so that it need not sort the children.
    """

    def __init__(self, headers: DataFrame, with_range: bool):
        self.ids = headers.select("id_transaction")
        self.bounds = None
        if with_range:
            lo, hi = self.ids.agg(F.min("id_transaction"), F.max("id_transaction")).first()
            self.bounds = (lo, hi)

    def restrict(self, child: DataFrame, fk: str) -> DataFrame:
        if self.bounds is not None:
            lo, hi = self.bounds
            if lo is None:
                return child.limit(0)
            child = child.where(F.col(fk).between(F.lit(lo), F.lit(hi)))
        return self._matched(child, self.ids.withColumnRenamed("id_transaction", fk), fk)

    def _matched(self, child: DataFrame, ids: DataFrame, fk: str) -> DataFrame:
        return child.join(ids if self.bounds is not None else ids.hint("shuffle_hash"), fk, "left_semi")

    def restrict_by_line(self, child: DataFrame, lines: DataFrame) -> DataFrame:
        """Rows of a line's child table that belong to ``lines``, read by the range of line ids where one is worth it."""
        fk = "transaction_detail_id_transaction_detail"
        ids = lines.select(F.col("id_transaction_detail").alias(fk))
        if self.bounds is not None:
            lo, hi = ids.agg(F.min(fk), F.max(fk)).first()
            if lo is None:
                return child.limit(0)
            child = child.where(F.col(fk).between(F.lit(lo), F.lit(hi)))
        return self._matched(child, ids, fk)


def _restrict(child: DataFrame, fk: str, ids) -> DataFrame:
    if ids is None:
        return child
    if isinstance(ids, HeaderIds):
        return ids.restrict(child, fk)
    return child.join(ids.withColumnRenamed("id_transaction", fk), fk, "left_semi")


def line_totals(lines: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Quantity, gross sales and cost of goods per transaction."""
    lines = _restrict(lines, "transactions_id_transaction", ids)
    qty = F.col("transaction_detail_jumlah")
    return (lines.groupBy(F.col("transactions_id_transaction").alias("id_transaction"))
            .agg(_zero_sum(qty).alias("product"),
                 _zero_sum(F.col("transaction_detail_total_price")).alias("gross_sales"),
                 _zero_sum(F.col("transaction_detail_price_modal") * qty).alias("hpp_product")))


def addon_line_cost(addons: DataFrame) -> DataFrame:
    """Ingredient ``cost`` of the add-ons of each sale line."""
    # in cents the price has no decimals, so the product keeps all six of the quantities
    cents = (F.col("transaction_addon_detail_harga_modal") * 100).cast("decimal(20,0)")
    quantity = F.col("transaction_addon_detail_quantity") * F.col("transaction_addon_detail_quantity_bahan")
    cost = (quantity * cents).cast("decimal(30,6)") * F.lit("0.01").cast("decimal(2,2)")
    return addons.groupBy("transaction_detail_id_transaction_detail").agg(F.sum(cost).alias("cost"))


def addon_cost(lines: DataFrame, addons: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Ingredient cost of add-ons per transaction (quantity x ingredient quantity x unit cost)."""
    lines = _restrict(lines, "transactions_id_transaction", ids)
    if isinstance(ids, HeaderIds):
        addons = ids.restrict_by_line(addons, lines)
    owner = lines.select(
        F.col("id_transaction_detail").alias("transaction_detail_id_transaction_detail"),
        F.col("transactions_id_transaction").alias("id_transaction"))
    per_line = addon_line_cost(addons)
    return (per_line.join(owner, "transaction_detail_id_transaction_detail")
            .groupBy("id_transaction").agg(_zero_sum(F.col("cost")).alias("hpp_addon")))


def commission_totals(commissions: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Staff commission per transaction; repeated rows all count, NULL amounts are skipped."""
    commissions = _restrict(commissions, "transactions_id_transaction", ids)
    return (commissions.groupBy(F.col("transactions_id_transaction").alias("id_transaction"))
            .agg(_zero_sum(F.col("commission_total_nominal")).alias("commission_sum")))


def payment_totals(payments: DataFrame, ids: DataFrame | None = None, cash_method: int = CASH_METHOD) -> DataFrame:
    """Per transaction: fees, value sum, count of values and whether any payment was cash."""
    payments = _restrict(payments, "transaction_id_transaction", ids)
    value = F.col("transaction_has_payment_method_value")
    return (payments.groupBy(F.col("transaction_id_transaction").alias("id_transaction"))
            .agg(_zero_sum(F.col("transaction_has_payment_method_mdr")).alias("mdr"),
                 F.sum(value).alias("pay_sum"),
                 F.count(value).alias("pay_terms"),
                 F.bool_or(F.col("payment_method_id_payment_method") == cash_method).alias("has_cash")))


def sales_fact(header: DataFrame, lines: DataFrame, addons: DataFrame, commissions: DataFrame,
               payments: DataFrame, start=None, end=None, closed: bool = True,
               merchant: int | None = None, clean_pattern: str | None = CONTROL_RUNS,
               restrict: bool | None = None) -> DataFrame:
    """One sales fact row per valid transaction (see the module docstring for the plan).

    ``restrict`` forces (True) or prevents (False) the semi join of the child
    tables to the selected headers; by default it is used when a window or a
    merchant narrows the headers.
    """
    h = select_headers(header, start, end, closed, merchant)
    narrow = (start is not None or merchant is not None) if restrict is None else restrict
    ids = HeaderIds(h, with_range=start is not None or restrict is True) if narrow else None
    j = (h.join(line_totals(lines, ids), "id_transaction", "left")
         .join(addon_cost(lines, addons, ids), "id_transaction", "left")
         .join(commission_totals(commissions, ids), "id_transaction", "left")
         .join(payment_totals(payments, ids), "id_transaction", "left"))
    refund = F.coalesce(F.col("transaction_refund"), F.lit(0))
    kembalian = F.col("transaction_kembalian")
    cash_value = F.col("pay_sum") - F.col("pay_terms") * kembalian
    payment_value = F.coalesce(F.when(F.coalesce(F.col("has_cash"), F.lit(False)), cash_value)
                               .otherwise(F.col("pay_sum")), F.lit(0))
    commission = F.when(commission_eligible(), F.coalesce(F.col("commission_sum"), F.lit(0))).otherwise(F.lit(0))
    split_child = (F.coalesce(F.col("transaction_pisah"), F.lit(0)) == 1) & non_empty(F.col("transaction_no_nota_parent"))
    refunded = F.coalesce(F.col("transaction_refund") > 0, F.lit(False))
    count_tx = F.when(split_child | refunded | non_empty(F.col("transaction_refund_reason")), 0).otherwise(1)
    fact = j.select(
        F.col("id_transaction").alias(FACT + "id_transaction"),
        "m_user_id_user", "m_cabang_id_cabang",
        (refund != 0).alias(FACT + "is_refund"),
        label_offset(F.col("transaction_tgl")).alias(FACT + "datetime"),
        F.to_date("transaction_tgl").alias(FACT + "date"),
        _dec(F.col("transaction_total")).alias(FACT + "sales_value"),
        _dec(payment_value).alias(FACT + "payment_value"),
        _dec(F.coalesce(F.col("gross_sales"), F.lit(0))).alias(FACT + "gross_sales"),
        _dec(refund).alias(FACT + "refund"),
        F.coalesce(F.col("transaction_type"), F.lit(UNKNOWN_ORDER_TYPE)).cast("int").alias(FACT + "order_type"),
        _dec(F.coalesce(F.col("product"), F.lit(0))).alias(FACT + "product"),
        _dec(F.coalesce(F.col("hpp_product"), F.lit(0))).alias(FACT + "hpp_product"),
        _dec(F.coalesce(F.col("hpp_addon"), F.lit(0))).alias(FACT + "hpp_addon"),
        _dec(F.coalesce(F.col("mdr"), F.lit(0))).alias(FACT + "mdr"),
        _dec(commission).alias(FACT + "commission"),
        count_tx.cast("int").alias(FACT + "count_transaction"),
    )
    if clean_pattern:
        fact = clean_by_regex(fact, clean_pattern)
    return conform(fact, FACT_SCHEMA)


def _refund_aware(prefix: str) -> list[Column]:
    """The eight refund-aware sales measures over fact rows."""
    def f(c: str) -> Column:
        return F.col(FACT + c)

    def exact(c: str) -> Column:
        return f(c).cast("decimal(34,8)")  # leaves room for five terms without losing decimals

    refund = f("is_refund")
    sale = ~refund | refund.isNull()
    cost = exact("mdr") + exact("hpp_product") + exact("hpp_addon") + exact("commission")
    zero = F.lit(0).cast(MEASURE)

    def on_sale(c: Column) -> Column:
        return F.when(sale, c).otherwise(zero)

    gross_value = F.when(F.coalesce(refund, F.lit(True)), exact("sales_value") + cost).otherwise(exact("sales_value") - cost)
    commission = F.when(refund == F.lit(False), f("commission")).when(refund, -f("commission")).otherwise(zero)
    sums = {
        "sales_value": on_sale(f("sales_value")),
        "payment_value": on_sale(f("payment_value")),
        "gross_value": gross_value,
        "gross_sales": on_sale(f("gross_sales")),
        "product_qty": on_sale(f("product")),
        "refund": F.when(sale, zero).otherwise(f("refund")),
        "commission": commission,
    }
    out = []
    for m in MEASURES:
        if m == "transaction":
            out.append(F.sum(f("count_transaction")).cast("long").alias(prefix + m))
        else:
            out.append(_dec(F.sum(sums[m])).alias(prefix + m))
    return out


def sales_hourly(fact: DataFrame) -> DataFrame:
    """Refund-aware measures per outlet, order type, date and local hour."""
    hour = F.substring(F.col(FACT + "datetime"), 12, 2).cast("int")
    return conform(fact.groupBy(*OUTLET, F.col(FACT + "order_type").alias(HOURLY + "order_type"),
                                hour.alias(HOURLY + "hour"), F.col(FACT + "date").alias(HOURLY + "date"))
                   .agg(*_refund_aware(HOURLY)), HOURLY_SCHEMA)


def sales_daily(fact: DataFrame) -> DataFrame:
    """Refund-aware measures per outlet, order type and date."""
    return conform(fact.groupBy(*OUTLET, F.col(FACT + "order_type").alias(DAILY + "order_type"),
                                F.col(FACT + "date").alias(DAILY + "date"))
                   .agg(*_refund_aware(DAILY)), DAILY_SCHEMA)


def daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """Daily mart from the hourly mart (the measures are additive over hours)."""
    return conform(_rollup(hourly, HOURLY, DAILY, [HOURLY + "order_type", HOURLY + "date"],
                           [DAILY + "order_type", DAILY + "date"]), DAILY_SCHEMA)


def _rollup(df: DataFrame, src: str, dst: str, group_src: list, group_dst: list[str]) -> DataFrame:
    keys = [(g if isinstance(g, Column) else F.col(g)).alias(n) for g, n in zip(group_src, group_dst)]
    aggs = [(F.sum(src + m).cast("long") if m == "transaction" else _dec(F.sum(src + m))).alias(dst + m)
            for m in MEASURES]
    return df.groupBy(*OUTLET, *keys).agg(*aggs)


def sales_monthly(daily: DataFrame) -> DataFrame:
    """Calendar-month sums of the daily mart."""
    d = F.col(DAILY + "date")
    return conform(_rollup(daily, DAILY, MONTHLY, [DAILY + "order_type", F.month(d), F.year(d)],
                           [MONTHLY + "order_type", MONTHLY + "month", MONTHLY + "year"]), MONTHLY_SCHEMA)


def sales_month_to_date(daily: DataFrame, day) -> DataFrame:
    """Month-to-date sums of the daily mart, from the first of ``day``'s month to ``day``."""
    d = F.lit(str(day)).cast("date")
    rows = daily.where(F.col(DAILY + "date").between(F.trunc(d, "month"), d))
    return sales_monthly(rows)


def sales_yearly(monthly: DataFrame) -> DataFrame:
    """Calendar-year sums of the monthly mart."""
    return conform(_rollup(monthly, MONTHLY, YEARLY, [MONTHLY + "order_type", MONTHLY + "year"],
                           [YEARLY + "order_type", YEARLY + "year"]), YEARLY_SCHEMA)
