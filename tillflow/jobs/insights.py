"""Reports for running the business: menu, prices, profit, staff, forecasts and restated taxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs import sales as J
from tillflow.jobs import tax as TX
from tillflow.plans import changes as CH
from tillflow.plans import menu as M
from tillflow.plans import prices as R
from tillflow.plans import sales as S
from tillflow.plans import staff as P
from tillflow.plans import tax as X
from tillflow.plans.forecast import outlet_forecast as forecast
from tillflow.plans.profit import line_profit as profit_per_line
from tillflow.sources.tables import Sources
from tillflow.warehouse import Warehouse


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five companions for each product, from what customers buy in the same sale."""
    src, path = Sources(spark, data_dir), Warehouse.fresh(spark, "bought_together").path("baskets")
    baskets = M.baskets(src.pos_transaction, src.transaction_detail)
    baskets.write.parquet(path)
    return M.bought_together(spark.read.schema(baskets.schema).parquet(path))


def menu_engineering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's products as stars, plowhorses, puzzles or dogs, by popularity and margin."""
    src = Sources(spark, data_dir)
    return M.menu_engineering(src.pos_transaction, src.transaction_detail, src.transaction_addon_detail)


def commission_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission to pay each employee per month, less that on refunded sales."""
    src = Sources(spark, data_dir)
    return P.commission_payout(src.pos_transaction, src.transaction_commission)


def cashier_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cashiers' void and refunded sales per month, with those flagged who have far more than expected."""
    return P.cashier_watch(Sources(spark, data_dir).pos_transaction)


def shift_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each cashier's shifts began and ended, what was sold, and the cash that should be in the drawer."""
    src = Sources(spark, data_dir)
    return P.shift_close(src.pos_transaction, src.transaction_has_payment_method)


def line_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of each sale line; a sale's lines add up to its profit in the sales mart."""
    src = Sources(spark, data_dir)
    return profit_per_line(src.pos_transaction, src.transaction_detail, src.transaction_addon_detail,
                           src.transaction_commission, src.transaction_has_payment_method)


def promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether customers spend more with each kind of promotion than on comparable sales without one."""
    src = Sources(spark, data_dir)
    return R.promo_effect(src.pos_transaction, src.transaction_has_promo)


def menu_price_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's price for a dish beside what all merchants charge for it."""
    return R.menu_price_benchmark(Sources(spark, data_dir).item_documents)


def outlet_forecast(spark: SparkSession, data_dir: str, first="2023-01-01", last="2024-06-02", days: int = 28) -> DataFrame:
    """Daily sales per outlet for the ``days`` after ``last``, learned from ``first`` to ``last``, beside the actual ones."""
    path = Warehouse.fresh(spark, "outlet_forecast").path("sales_daily")
    S.sales_daily(J.build_fact(spark, data_dir)).write.parquet(path)
    return forecast(spark.read.schema(S.DAILY_SCHEMA).parquet(path), first, last, int(days))


def tax_restatement(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Outlets and months whose reported taxes change with later corrections of sales; only changed sales are worked out anew."""
    wh, src = warehouse or Warehouse.fresh(spark, "tax_restatement"), Sources(spark, data_dir)
    reported = wh.table("tax_fact")
    if not reported.exists():
        TX.tax_fact(spark, data_dir, wh)
    path = Warehouse.fresh(spark, "tax_changes").path("newest")
    newest = CH.newest_changes(src.transaction_changes)
    newest.write.parquet(path)
    newest = spark.read.schema(newest.schema).parquet(path)
    corrected = X.tax_fact(CH.headers_after(newest), src.transaction_detail, src.transaction_detail_extend, restrict=True)
    return X.tax_restatement(reported.read(), newest.select("id_transaction"), corrected)
