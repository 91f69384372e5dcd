"""Profit of every sale line, with a sale's value and fees dealt out to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.filters import commission_eligible
from tillflow.plans.menu import kept_sales
from tillflow.plans.sales import addon_line_cost, commission_totals, payment_totals
from tillflow.schemas import MEASURE


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(19,0)")


def deal_out(rows: DataFrame, amounts: list[str], weight: str, group: str, tie: str) -> DataFrame:
    """Replace each of ``amounts``, whole numbers that all rows of a ``group`` repeat, by the row's share in proportion to ``weight``.

    Shares are whole, and those of a group add up to its amount: each is cut towards zero, and what is left goes one by one to
    the rows that lost most by the cut, ties to the smaller ``tie``.  Negative weights count as 0; if all are 0, all weigh alike.
    """
    whole = Window.partitionBy(group)
    rows = rows.withColumn("_weight", F.greatest(F.coalesce(weight, F.lit(0)), F.lit(0)).cast("decimal(19,0)"))
    rows = rows.withColumn("_weight", F.when(F.max("_weight").over(whole) == 0, 1).otherwise(F.col("_weight")).cast("decimal(19,0)"))
    rows = rows.withColumn("_all", F.sum("_weight").over(whole).cast("decimal(38,0)"))
    for name in amounts:
        product = (F.abs(name).cast("decimal(18,0)") * F.col("_weight")).cast("decimal(38,0)")
        rows = (rows.withColumn("_lost", product % F.col("_all")).withColumn("_share", F.call_function("div", product, F.col("_all")))
                .withColumn("_left", F.abs(name) - F.sum("_share").over(whole))
                .withColumn("_place", F.row_number().over(whole.orderBy(F.desc("_lost"), tie))))
        share = F.col("_share") + (F.col("_place") <= F.col("_left")).cast("int")
        rows = rows.withColumn(name, (F.signum(name).cast("int") * share).cast("decimal(20,0)"))
    return rows.drop("_weight", "_all", "_lost", "_share", "_left", "_place")


def line_profit(header: DataFrame, lines: DataFrame, addons: DataFrame, commissions: DataFrame, payments: DataFrame) -> DataFrame:
    """Value, cost, fees and profit of each line of the sales that were not refunded.

    A sale's value, and its payment fees with its commission, are dealt out over its lines by their price.  A sale without
    lines has one row with the whole amounts.
    """
    sales = (kept_sales(header).join(commission_totals(commissions), "id_transaction", "left")
             .join(payment_totals(payments), "id_transaction", "left"))
    commission = F.when(commission_eligible(), F.coalesce("commission_sum", F.lit(0))).otherwise(0)
    sales = sales.select("id_transaction", "m_user_id_user", "m_cabang_id_cabang", F.to_date("transaction_tgl").alias("date"),
                         _cents(F.col("transaction_total")).alias("sales_value"),
                         _cents(F.coalesce("mdr", F.lit(0)) + commission).alias("fee"))
    own = F.coalesce(F.col("transaction_detail_price_modal") * F.col("transaction_detail_jumlah"), F.lit(0))
    extra = addon_line_cost(addons).withColumnRenamed("transaction_detail_id_transaction_detail", "id_transaction_detail")
    sold = lines.join(extra, "id_transaction_detail", "left").select(
        F.col("transactions_id_transaction").alias("id_transaction"), "id_transaction_detail", "m_product_id_product",
        (own.cast("decimal(36,8)") + F.coalesce("cost", F.lit(0)).cast("decimal(36,8)")).cast(MEASURE).alias("cost"),
        _cents(F.col("transaction_detail_total_price")).alias("price"))
    dealt = deal_out(sales.join(sold, "id_transaction", "left"), ["sales_value", "fee"], "price", "id_transaction", "id_transaction_detail")
    money = lambda c: (F.col(c) * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(36,8)")
    cost = F.coalesce("cost", F.lit(0)).cast("decimal(36,8)")
    return dealt.select("id_transaction", "id_transaction_detail", "m_user_id_user", "m_cabang_id_cabang", "date", "m_product_id_product",
                        money("sales_value").cast(MEASURE).alias("sales_value"), cost.cast(MEASURE).alias("cost"),
                        money("fee").cast(MEASURE).alias("fee"), (money("sales_value") - cost - money("fee")).cast(MEASURE).alias("profit"))
