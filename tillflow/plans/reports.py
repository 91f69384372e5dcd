"""Business reports over the sales facts and marts.

Top-k reports use ``row_number`` over a window with a ``<= k`` filter, which
Spark plans with a partial window-group limit before the shuffle, so each map
task forwards at most k rows per group.  Approximate reports use the
HyperLogLog++ and quantile-summary aggregates, which merge partial sketches
instead of shuffling raw values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.filters import valid_sale
from tillflow.operators.relational import dealt_by_key
from tillflow.plans import sales as S
from tillflow.schemas import MEASURE

F_ = S.FACT


def _ym(d: Column):
    return [F.year(d).alias("year"), F.month(d).alias("month")]


def _top_k(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def outlet_top_sales(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k outlets with the highest net sales per calendar month (ties: smaller outlet, then merchant)."""
    d = F.col(S.DAILY + "date")
    monthly = (daily.groupBy(*_ym(d), *S.OUTLET)
               .agg(F.sum(S.DAILY + "sales_value").cast(MEASURE).alias("sales_value")))
    top = _top_k(monthly, ["year", "month"],
                 [F.col("sales_value").desc(), F.col("m_cabang_id_cabang").asc(), F.col("m_user_id_user").asc()], k)
    return top.select("year", "month", F.col("rank").cast("int"), *S.OUTLET, "sales_value")


def merchant_month_summary(fact: DataFrame) -> DataFrame:
    """Per merchant and month: net sales, refunds, counted transactions, fact rows and average ticket."""
    sale = ~F.col(F_ + "is_refund")
    zero = F.lit(0).cast(MEASURE)
    out = (fact.groupBy("m_user_id_user", *_ym(F.col(F_ + "date")))
           .agg(F.sum(F.when(sale, F.col(F_ + "sales_value")).otherwise(zero)).cast(MEASURE).alias("sales_value"),
                F.sum(F.when(~sale, F.col(F_ + "refund")).otherwise(zero)).cast(MEASURE).alias("refund"),
                F.sum(F_ + "count_transaction").cast("long").alias("transactions"),
                F.count(F.lit(1)).alias("fact_rows")))
    avg = F.when(F.col("transactions") != 0, F.col("sales_value").cast("double") / F.col("transactions"))
    return out.withColumn("avg_ticket", avg)


def refund_rate(fact: DataFrame) -> DataFrame:
    """Per outlet and month: fact rows, refund rows, their share and the refunded amount."""
    refund = F.col(F_ + "is_refund")
    return (fact.groupBy(*S.OUTLET, *_ym(F.col(F_ + "date")))
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.count_if(refund).alias("refund_rows"),
                 F.coalesce(F.sum(F.when(refund, F.col(F_ + "refund"))), F.lit(0)).cast(MEASURE).alias("refund_value"))
            .select(*S.OUTLET, "year", "month", "fact_rows", "refund_rows",
                    (F.col("refund_rows") / F.col("fact_rows")).cast("double").alias("refund_rate"), "refund_value"))


def payment_method_mix(header: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows, amounts and fees per merchant, month and method, with each method's share."""
    h = header.where(valid_sale()).select(F.col("id_transaction").alias("transaction_id_transaction"),
                                          "m_user_id_user", "transaction_tgl")
    rows = payments.join(h, "transaction_id_transaction")
    mix = (rows.groupBy("m_user_id_user", *_ym(F.col("transaction_tgl")), "payment_method_id_payment_method")
           .agg(F.count(F.lit(1)).alias("payment_rows"),
                F.sum("transaction_has_payment_method_value").cast(MEASURE).alias("value"),
                F.coalesce(F.sum("transaction_has_payment_method_mdr"), F.lit(0)).cast(MEASURE).alias("mdr")))
    total = F.sum("value").over(Window.partitionBy("m_user_id_user", "year", "month"))
    return mix.withColumn("value_share", F.when(total != 0, F.col("value").cast("double") / total.cast("double")))


def valid_lines(header: DataFrame, lines: DataFrame) -> DataFrame:
    """Sale lines of valid sales and orders, with their header's merchant and sale time."""
    h = header.where(valid_sale()).select(F.col("id_transaction").alias("transactions_id_transaction"),
                                          "m_user_id_user", "transaction_tgl")
    return lines.join(h, "transactions_id_transaction")


def product_sales(header: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product and month: quantity, gross sales, lines and distinct transactions.

    Lines are summed per transaction first, where the join has brought them together, so transactions are counted
    without a second shuffle of all lines.
    """
    sale, measures = "transactions_id_transaction", ["transaction_detail_jumlah", "transaction_detail_total_price"]
    header = header.select("id_transaction", "m_user_id_user", "transaction_tgl", "status", "transaction_purpose")
    header, lines = dealt_by_key((header, "id_transaction"), (lines.select(sale, "m_product_id_product", *measures), sale))
    per_sale = (valid_lines(header, lines)
                .groupBy(sale, "m_product_id_product", *_ym(F.col("transaction_tgl")))
                .agg(*[F.sum(m).alias(m) for m in measures], F.count(F.lit(1)).alias("lines")))
    return (per_sale.groupBy("m_product_id_product", "year", "month")
            .agg(F.sum("transaction_detail_jumlah").cast(MEASURE).alias("quantity"),
                 F.sum("transaction_detail_total_price").cast(MEASURE).alias("gross_sales"),
                 F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("transactions")))


def top_products_per_merchant(header: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """Each merchant's k best-selling products by quantity (ties: smaller product id)."""
    per = (valid_lines(header, lines).groupBy("m_user_id_user", "m_product_id_product")
           .agg(F.sum("transaction_detail_jumlah").cast(MEASURE).alias("quantity")))
    top = _top_k(per, ["m_user_id_user"], [F.col("quantity").desc(), F.col("m_product_id_product").asc()], k)
    return top.select("m_user_id_user", F.col("rank").cast("int"), "m_product_id_product", "quantity")


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Per outlet and hour of day: trading days, sales and average sales on those days."""
    return (hourly.groupBy(*S.OUTLET, F.col(S.HOURLY + "hour").alias("hour"))
            .agg(F.countDistinct(S.HOURLY + "date").alias("days"),
                 F.sum(S.HOURLY + "sales_value").cast(MEASURE).alias("sales_value"))
            .withColumn("avg_sales_value", F.col("sales_value").cast("double") / F.col("days")))


def approx_distinct_cashiers(header: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cashiers per merchant and month."""
    h = header.where(valid_sale())
    return (h.groupBy("m_user_id_user", *_ym(F.col("transaction_tgl")))
            .agg(F.approx_count_distinct("transaction_id_kasir_bayar", rsd).cast("double").alias("cashiers")))


def approx_active_outlets(header: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of outlets with valid sales per date."""
    h = header.where(valid_sale())
    outlet = F.xxhash64("m_user_id_user", "m_cabang_id_cabang")
    return (h.groupBy(F.to_date("transaction_tgl").alias("date"))
            .agg(F.approx_count_distinct(outlet, rsd).cast("double").alias("outlets")))


def approx_basket_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of each merchant's sale values from a mergeable quantile summary."""
    sales = fact.where(~F.col(F_ + "is_refund"))
    q = F.percentile_approx(F.col(F_ + "sales_value"), [0.5, 0.9], accuracy)
    return (sales.groupBy("m_user_id_user").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("m_user_id_user", "n", F.col("q")[0].cast(MEASURE).alias("p50"),
                    F.col("q")[1].cast(MEASURE).alias("p90")))


def sales_mart_reconcile(fact: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Per date, the fact, hourly and daily sales marts must agree on sales value and count."""
    zero = F.lit(0).cast(MEASURE)
    f = (fact.groupBy(F.col(F_ + "date").alias("date"))
         .agg(F.count(F.lit(1)).alias("fact_rows"),
              F.sum(F.when(~F.col(F_ + "is_refund"), F.col(F_ + "sales_value")).otherwise(zero))
              .cast(MEASURE).alias("fact_sales_value"),
              F.sum(F_ + "count_transaction").cast("long").alias("fact_transactions")))
    h = (hourly.groupBy(F.col(S.HOURLY + "date").alias("date"))
         .agg(F.sum(S.HOURLY + "sales_value").cast(MEASURE).alias("hourly_sales_value")))
    d = (daily.groupBy(F.col(S.DAILY + "date").alias("date"))
         .agg(F.sum(S.DAILY + "sales_value").cast(MEASURE).alias("daily_sales_value"),
              F.sum(S.DAILY + "transaction").cast("long").alias("daily_transactions")))
    j = f.join(h, "date", "left").join(d, "date", "left")
    ok = (F.col("fact_sales_value") == F.col("hourly_sales_value")) & \
         (F.col("fact_sales_value") == F.col("daily_sales_value")) & \
         (F.col("fact_transactions") == F.col("daily_transactions"))
    return j.select("date", "fact_rows", "fact_sales_value", "hourly_sales_value", "daily_sales_value",
                    "fact_transactions", "daily_transactions", F.coalesce(ok, F.lit(False)).alias("consistent"))


def tax_mart_reconcile(fact: DataFrame, daily: DataFrame) -> DataFrame:
    """Per date, the tax fact and the daily tax mart must agree on all three measures."""
    from tillflow.plans import tax as X
    f = fact.groupBy(F.col(X.FACT + "date").alias("date")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.sum(X.FACT + m).cast(MEASURE).alias(f"fact_{m}") for m in X.MEASURES])
    d = daily.groupBy(F.col(X.MART + "date").alias("date")).agg(
        *[F.sum(X.MART + m).cast(MEASURE).alias(f"daily_{m}") for m in X.MEASURES])
    j = f.join(d, "date", "left")
    ok = F.lit(True)
    for m in X.MEASURES:
        ok = ok & F.col(f"fact_{m}").eqNullSafe(F.col(f"daily_{m}"))
    return j.select("date", "fact_rows", *[c for m in X.MEASURES for c in (f"fact_{m}", f"daily_{m}")],
                    F.coalesce(ok, F.lit(False)).alias("consistent"))


def outlet_day_gaps(daily: DataFrame) -> DataFrame:
    """Per outlet: first and last trading date, trading days, days missing between them, longest gap.

    Dates are first reduced to one row per outlet and date, so the window per
    outlet holds at most one row per calendar day whatever the outlet's volume.
    """
    days = daily.select(*S.OUTLET, F.col(S.DAILY + "date").alias("date")).distinct()
    w = Window.partitionBy(*S.OUTLET).orderBy("date")
    gaps = days.withColumn("gap", F.coalesce(F.datediff("date", F.lag("date").over(w)) - 1, F.lit(0)))
    return (gaps.groupBy(*S.OUTLET)
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("trading_days"), F.sum("gap").cast("long").alias("missing_days"),
                 F.max("gap").cast("int").alias("longest_gap")))
