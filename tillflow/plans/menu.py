"""What a menu's products bring in, and which of them customers buy together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.exact import exact_fraction, wide_product
from tillflow.operators.filters import valid_sale
from tillflow.plans.sales import addon_line_cost
from tillflow.schemas import MEASURE

#: Pairs of a sale's products are formed in parts, each of about so many products with all others.
PRODUCTS_AT_ONCE = 200


def kept_sales(header: DataFrame) -> DataFrame:
    """Valid sales that were not refunded."""
    return header.where(valid_sale() & (F.coalesce("transaction_refund", F.lit(0)) == 0))


def baskets(header: DataFrame, lines: DataFrame) -> DataFrame:
    """``sale`` and ``product``, once for each product of a kept sale."""
    sales = kept_sales(header).select(F.col("id_transaction").alias("sale"))
    return lines.select(F.col("transactions_id_transaction").alias("sale"), F.col("m_product_id_product").alias("product")).join(
        sales, "sale", "left_semi").distinct()


def pair_counts(basket: DataFrame, products: DataFrame, at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """In how many sales each two of ``products`` stand together (``product`` < ``companion``).

    A sale of very many products is dealt into parts, so that no task forms all its pairs.
    """
    basket = basket.join(products.select("product"), "product", "left_semi")
    parts = basket.groupBy("sale").agg(F.ceil(F.count("*") / at_once).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1")
    dealt = basket.join(parts.drop("n"), "sale")
    own = dealt.select("sale", F.pmod(F.xxhash64("product"), "parts").cast("int").alias("part"), "product")
    every = dealt.select("sale", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product").alias("companion"))
    return own.join(every, ["sale", "part"]).where("product < companion").groupBy("product", "companion").agg(F.count("*").alias("together"))


def bought_together(basket: DataFrame, least_together: int = 3, companions: int = 5) -> DataFrame:
    """Up to ``companions`` products for each that stand in the same sale more often than chance explains, best lift first.

    Products in fewer than ``least_together`` sales are in no such pair and are left out before pairs are formed.
    """
    total = F.lit(basket.agg(F.count_distinct("sale")).first()[0])
    sold = basket.groupBy("product").agg(F.count("*").alias("sales")).where(F.col("sales") >= least_together)
    pairs = pair_counts(basket, sold).where(F.col("together") >= least_together)
    both = pairs.union(pairs.select("companion", "product", "together"))
    counted = both.join(sold, "product").join(sold.select(F.col("product").alias("companion"), F.col("sales").alias("companion_sales")), "companion")

    def times(a: Column, b: Column) -> Column:
        return a.cast("decimal(19,0)") * b.cast("decimal(19,0)")

    # for one product, the lift grows with together / companion_sales
    best = Window.partitionBy("product").orderBy(F.desc("share"), F.desc("together"), "companion")
    ranked = (counted.where(times(F.col("together"), total) > times(F.col("sales"), F.col("companion_sales")))
              .withColumn("share", exact_fraction(F.col("together"), F.col("companion_sales")))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= companions))
    confidence = F.col("together") / F.col("sales")
    return ranked.select(F.col("product").alias("product_id"), "rank", F.col("companion").alias("companion_id"), "together",
                         confidence.alias("confidence"), (confidence * total / F.col("companion_sales")).alias("lift"))


def menu_engineering(header: DataFrame, lines: DataFrame, addons: DataFrame) -> DataFrame:
    """Each merchant's products as star, plowhorse, puzzle or dog.

    A product is popular with at least 70% of an average product's quantity, and profitable with at least the menu's average
    margin a piece; both are decided in whole numbers, so a product exactly on a threshold reaches it.
    """
    sales = kept_sales(header).select(F.col("id_transaction").alias("transactions_id_transaction"), "m_user_id_user")
    sold = lines.join(sales, "transactions_id_transaction")
    group, quantity = ["m_user_id_user", "m_product_id_product"], F.col("transaction_detail_jumlah")
    extra = (addon_line_cost(addons).withColumnRenamed("transaction_detail_id_transaction_detail", "id_transaction_detail")
             .join(sold.select("id_transaction_detail", *group), "id_transaction_detail"))
    products = sold.groupBy(*group).agg(F.sum(quantity).cast(MEASURE).alias("quantity"),
                                        F.sum("transaction_detail_total_price").cast(MEASURE).alias("gross_sales"),
                                        F.sum(F.col("transaction_detail_price_modal") * quantity).alias("own_cost"))
    cost = F.coalesce("own_cost", F.lit(0)).cast("decimal(36,8)") + F.coalesce("extra_cost", F.lit(0)).cast("decimal(36,8)")
    products = (products.join(extra.groupBy(*group).agg(F.sum("cost").alias("extra_cost")), group, "left")
                .withColumn("cost", cost.cast(MEASURE))
                .withColumn("margin", (F.col("gross_sales").cast("decimal(36,8)") - F.col("cost").cast("decimal(36,8)")).cast(MEASURE)))
    units = lambda c, digits: (F.col(c).cast(f"decimal(28,{digits})") * F.lit(10 ** digits)).cast("decimal(30,0)")
    products = products.withColumn("q", units("quantity", 3)).withColumn("m", units("margin", 8))
    menus = products.groupBy("m_user_id_user").agg(F.count("*").alias("n"), F.sum("q").cast("decimal(30,0)").alias("all_q"),
                                                   F.sum("m").cast("decimal(30,0)").alias("all_m"))
    popular = wide_product(F.col("q") * 10, F.col("n")) >= wide_product(F.col("all_q"), F.lit(7))
    profitable = wide_product(F.col("m"), F.col("all_q")) >= wide_product(F.col("all_m"), F.col("q"))
    kind = F.when(popular & profitable, "star").when(popular, "plowhorse").when(profitable, "puzzle").otherwise("dog")
    return products.join(menus, "m_user_id_user").select(*group, "quantity", "gross_sales", "cost", "margin", kind.alias("class"))
