"""Staff reports: commission to pay, cashiers who reverse unusually many sales, and the takings of each shift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.scalars import CASH_METHOD, SALE_PURPOSES, VALID_STATUS, after_epoch
from tillflow.operators.filters import commission_eligible, valid_sale
from tillflow.schemas import MEASURE


def _refunded():
    return F.coalesce("transaction_refund", F.lit(0)) != 0


def _year_month() -> list:
    return [F.year("transaction_tgl").alias("year"), F.month("transaction_tgl").alias("month")]


def commission_payout(header: DataFrame, commissions: DataFrame) -> DataFrame:
    """Monthly commission per employee: earned, taken back for refunded sales, and the rest to pay."""
    sales = header.where(valid_sale() & commission_eligible()).select(
        F.col("id_transaction").alias("transactions_id_transaction"), "m_user_id_user", *_year_month(), _refunded().alias("refunded"))
    amount = F.col("commission_total_nominal")
    # one row per sale and employee first, so that sales are counted without gathering their ids
    per_sale = commissions.join(sales, "transactions_id_transaction").groupBy(
        "transactions_id_transaction", "m_user_id_user", "m_employee_id_employee", "year", "month").agg(
        F.sum(F.when(~F.col("refunded"), amount)).alias("earned"), F.sum(F.when(F.col("refunded"), amount)).alias("reversed"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MEASURE)
    paid = per_sale.groupBy("m_user_id_user", "m_employee_id_employee", "year", "month").agg(
        F.count("*").alias("sales"), total("earned").alias("earned"), total("reversed").alias("reversed"))
    payout = F.col("earned").cast("decimal(36,8)") - F.col("reversed").cast("decimal(36,8)")
    return paid.withColumn("payout", payout.cast(MEASURE))


def cashier_watch(header: DataFrame, least_reversed: int = 3, limit: int = 3) -> DataFrame:
    """Void and refunded sales per cashier and month, scored against the merchant's share of them in that month.

    ``score`` is how many standard deviations a cashier lies above what the share lets one expect.  Whether it exceeds
    ``limit`` is decided in whole numbers.
    """
    sales = header.where(F.col("transaction_purpose").isin(*SALE_PURPOSES) & after_epoch(F.col("transaction_tgl"))
                         & F.col("transaction_id_kasir_bayar").isNotNull())
    month, void = ["m_user_id_user", "year", "month"], F.col("status") != VALID_STATUS
    cashiers = sales.groupBy("m_user_id_user", F.col("transaction_id_kasir_bayar").alias("cashier_id"), *_year_month()).agg(
        F.count("*").alias("sales"), F.count_if(void).alias("voids"), F.count_if(~void & _refunded()).alias("refunds"))
    all_sales = cashiers.groupBy(*month).agg(F.sum("sales").alias("all"), F.sum(F.col("voids") + F.col("refunds")).alias("all_reversed"))
    whole = lambda c: c.cast("decimal(19,0)")
    n, reversed_, all_, all_reversed = (whole(c) for c in (F.col("sales"), F.col("voids") + F.col("refunds"), F.col("all"), F.col("all_reversed")))
    above = whole(reversed_ * all_ - n * all_reversed)
    spread = whole(n * all_reversed) * whole(all_ - all_reversed)
    share = F.col("all_reversed") / F.col("all")
    score = (F.col("voids") + F.col("refunds") - F.col("sales") * share) / F.sqrt(F.col("sales") * share * (1 - share))
    flagged = (reversed_ >= least_reversed) & (above > 0) & (above * above > spread * limit ** 2)
    return cashiers.join(all_sales, month).select(
        "m_user_id_user", "cashier_id", "year", "month", "sales", "voids", "refunds",
        F.when((F.col("all_reversed") > 0) & (F.col("all_reversed") < F.col("all")), score).alias("score"), flagged.alias("flagged"))


def shift_close(header: DataFrame, payments: DataFrame, pause: str = "4 hours") -> DataFrame:
    """Each cashier's shifts: paid sales with no more than ``pause`` between one and the next, and the cash they should have brought in.

    Change given and refunds are taken off the cash of sales that were paid in cash, at least in part.
    """
    paid = header.where(valid_sale() & F.col("transaction_tgl_payment").isNotNull() & F.col("transaction_id_kasir_bayar").isNotNull())
    in_cash = payments.where(F.col("payment_method_id_payment_method") == CASH_METHOD).groupBy(
        F.col("transaction_id_transaction").alias("id_transaction")).agg(F.sum("transaction_has_payment_method_value").alias("value"))
    zero = F.lit(0)
    cash = F.col("value") - F.coalesce("transaction_kembalian", zero) - F.coalesce("transaction_refund", zero)
    shift = F.session_window("transaction_tgl_payment", pause)  # sessions that only touch are one
    total = lambda c: F.coalesce(F.sum(c), zero).cast(MEASURE)
    return paid.join(in_cash, "id_transaction", "left").groupBy(
        "m_user_id_user", "m_cabang_id_cabang", F.col("transaction_id_kasir_bayar").alias("cashier_id"), shift.alias("shift")).agg(
        F.min("transaction_tgl_payment").alias("shift_start"), F.max("transaction_tgl_payment").alias("shift_end"), F.count("*").alias("sales"),
        total(F.when(~_refunded(), F.col("transaction_total"))).alias("sales_value"), total(cash).alias("cash")).drop("shift")
