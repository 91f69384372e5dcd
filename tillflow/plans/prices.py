"""What promotions and prices do: sales with and without promotion, and a dish's price among all merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.plans.menu import kept_sales
from tillflow.schemas import MEASURE

#: Names that stand for a missing one.
NO_NAME = ("", "none", "nan")


def promo_effect(header: DataFrame, promos: DataFrame) -> DataFrame:
    """Per merchant and promotion category: what its sales bring in beside sales without promotion at the same outlet and month.

    Sales are summed up per outlet and month before they are compared, so a merchant with very many sales is no hot spot.
    """
    place = ["m_user_id_user", "m_cabang_id_cabang", "month"]
    sales = kept_sales(header).select(F.col("id_transaction").alias("transactions_id_transaction"), "m_user_id_user", "m_cabang_id_cabang",
                                      F.trunc("transaction_tgl", "month").alias("month"), "transaction_total")
    ticket = F.sum("transaction_total").cast("double")
    plain = sales.join(promos, "transactions_id_transaction", "left_anti").groupBy(*place).agg((ticket / F.count("*")).alias("plain_ticket"))
    used = promos.groupBy("transactions_id_transaction", F.col("m_category_promo_id_category_promo").alias("category")).agg(
        F.sum("transaction_promo_value").alias("discount"))
    promoted = sales.join(used, "transactions_id_transaction").groupBy(*place, "category").agg(
        F.count("*").alias("sales"), F.sum("discount").alias("discount"), ticket.alias("takings"))
    compared = F.col("plain_ticket").isNotNull()
    effect = promoted.join(plain, place, "left").groupBy("m_user_id_user", "category").agg(
        F.sum("sales").alias("promo_sales"), F.sum("discount").cast(MEASURE).alias("discount"),
        F.coalesce(F.sum(F.when(compared, F.col("sales"))), F.lit(0)).alias("compared_sales"),
        F.sum(F.when(compared, F.col("takings"))).alias("takings"), F.sum(F.col("plain_ticket") * F.col("sales")).alias("expected"))
    effect = effect.withColumn("avg_ticket", F.try_divide("takings", "compared_sales")).withColumn(
        "expected_ticket", F.try_divide("expected", "compared_sales"))
    return effect.select("m_user_id_user", "category", "promo_sales", "discount", "compared_sales", "avg_ticket", "expected_ticket",
                         (F.col("avg_ticket") - F.col("expected_ticket")).alias("uplift"))


def menu_price_benchmark(documents: DataFrame) -> DataFrame:
    """Each merchant's lowest price for a dish beside the median price of all merchants that offer a dish of that name.

    Merchants are counted per price first.  The median is where the counts, in order of price, pass the middle.
    """
    newest = Window.partitionBy("_id").orderBy(F.desc_nulls_last("updated_at"))
    offers = documents.withColumn("_age", F.rank().over(newest)).where("_age = 1").where(F.coalesce("has_active_status", F.lit(True)))
    dish = F.trim(F.regexp_replace(F.lower("name"), r"[ \t\r\n]+", " "))
    price = F.col("variant.price")
    prices = (offers.select("merchant_id", dish.alias("dish"), F.explode("variants").alias("variant"))
              .where(~F.col("dish").isin(*NO_NAME) & (price > 0) & (price < float("inf")))
              .groupBy("merchant_id", "dish").agg(F.min(price).alias("price")))
    every = Window.partitionBy("dish")
    up_to = every.orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    steps = (prices.groupBy("dish", "price").agg(F.count("*").alias("n")).withColumn("reached", F.sum("n").over(up_to))
             .withColumn("merchants", F.sum("n").over(every)))
    # the first price whose count reaches half of the merchants, and the first that passes it
    lower = F.min(F.when(F.col("reached") * 2 >= F.col("merchants"), F.col("price"))).over(every)
    upper = F.min(F.when(F.col("reached") * 2 > F.col("merchants"), F.col("price"))).over(every)
    market = steps.select("dish", "price", "merchants", ((lower + upper) / 2).alias("market_price"), (F.col("reached") - F.col("n")).alias("cheaper"))
    return prices.join(market, ["dish", "price"]).select("merchant_id", "dish", "price", "merchants", "market_price", "cheaper")
