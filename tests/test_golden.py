"""Hand-worked golden rows for the sales, tax and compliment facts and marts.

The seven transactions are made up for the test; each exercises one branch of
the business rules (cash change, split bill, refund, unknown order type,
void sale, complimentary sale).
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow.plans import compliment as C
from tillflow.plans import sales as S
from tillflow.plans import tax as X
from tillflow import schemas

WINDOW = ("2023-10-01 00:00:00", "2023-10-02 00:00:00")


def ts(s):
    return dt.datetime.fromisoformat(s)


def header(i, time, total, **kw):
    row = dict(id_transaction=i, m_user_id_user=1, m_cabang_id_cabang=10, transaction_tgl=ts(time),
               transaction_tgl_payment=ts(time), status="1", transaction_purpose="5", transaction_type=1,
               transaction_total=Decimal(total), transaction_paid=None, transaction_kembalian=Decimal(0),
               transaction_refund=Decimal(0), transaction_refund_reason=None, transaction_pisah=0,
               transaction_no_payment=1, transaction_no_nota=f"N{i}", transaction_no_nota_parent=None,
               transaction_type_detail=None, transaction_tax_nominal=Decimal(0), transaction_id_kasir_bayar=5,
               transaction_otoritas=None, transaction_jumlah_pesanan=1, transaction_catatan=None, updatedate=ts(time))
    row.update(kw)
    return tuple(row[f.name] for f in schemas.POS_TRANSACTION.fields)


@pytest.fixture(scope="module")
def tables(spark):
    d = Decimal
    headers = [
        header(1, "2023-10-01 09:15:00", "100", transaction_kembalian=d(20), transaction_tax_nominal=d(10)),
        header(2, "2023-10-01 09:45:00", "50", transaction_purpose="9", transaction_tax_nominal=d(9),
               transaction_type_detail='{"tax_base_type":2}'),
        header(3, "2023-10-01 10:00:00", "-50", transaction_refund=d(50), transaction_refund_reason="damaged"),
        header(4, "2023-10-01 11:00:00", "30", transaction_pisah=1, transaction_no_nota_parent="N1",
               transaction_no_payment=2, transaction_kembalian=d(5), transaction_type_detail='{"tax_base_type":0}'),
        header(5, "2023-10-02 00:00:00", "10", transaction_type=None, transaction_refund=None),
        header(6, "2023-10-01 12:00:00", "999", status="0"),
        header(7, "2023-10-01 03:00:00", "0", transaction_otoritas=3, transaction_type_detail=""),
    ]
    lines = [(11, 1, 100, d("2"), d("10"), d("60"), d("3"), d("6")), (12, 1, 101, d("1"), d("15"), d("40"), d("4"), d("4")),
             (21, 2, 100, d("1"), d("20"), d("50"), d("5"), d("5")), (31, 3, 102, d("1"), d("20"), d("50"), d("0"), d("0"))]
    addons = [(1, 11, d("2"), d("1.5"), d("2"))]
    extensions = [(1, 21, "PB1")]
    commissions = [(1, 7, d(3)), (1, 8, d(2)), (3, 7, d(2)), (4, 7, d(4))]
    payments = [(1, 1, d(120), d(0)), (2, 2, d(50), d(1)), (4, 1, d(15), d(0)), (4, 2, d(20), d("0.5"))]
    promos = [(7, 4, d(25)), (7, 4, d(10)), (7, 1, d(99))]
    mk = spark.createDataFrame
    return dict(
        header=mk(headers, schemas.POS_TRANSACTION), lines=mk(lines, schemas.TRANSACTION_DETAIL),
        addons=mk(addons, schemas.TRANSACTION_ADDON_DETAIL), extensions=mk(extensions, schemas.TRANSACTION_DETAIL_EXTEND),
        commissions=mk(commissions, schemas.TRANSACTION_COMMISSION),
        payments=mk(payments, schemas.TRANSACTION_HAS_PAYMENT_METHOD), promos=mk(promos, schemas.TRANSACTION_HAS_PROMO))


def sales_fact(t, **kw):
    return S.sales_fact(t["header"], t["lines"], t["addons"], t["commissions"], t["payments"], *WINDOW, **kw)


def test_sales_fact_golden_rows(tables):
    p = S.FACT
    cols = ["is_refund", "order_type", "sales_value", "payment_value", "gross_sales", "refund", "product",
            "hpp_product", "hpp_addon", "mdr", "commission", "count_transaction"]
    got = {r[p + "id_transaction"]: tuple(float(r[p + c]) if isinstance(r[p + c], Decimal) else r[p + c] for c in cols)
           for r in sales_fact(tables).collect()}
    assert got == {
        1: (False, 1, 100, 100, 100, 0, 3, 35, 6, 0, 5, 1),
        2: (False, 1, 50, 50, 50, 0, 1, 20, 0, 1, 0, 1),
        3: (True, 1, -50, 0, 50, 50, 1, 20, 0, 0, 2, 0),
        4: (False, 1, 30, 25, 0, 0, 0, 0, 0, 0.5, 0, 0),
        5: (False, 99, 10, 0, 0, 0, 0, 0, 0, 0, 0, 1),
        7: (False, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1),
    }


def test_sales_fact_labels_local_time(tables):
    row = sales_fact(tables).where(F.col(S.FACT + "id_transaction") == 1).first()
    assert row[S.FACT + "datetime"] == "2023-10-01 09:15:00 +07:00"
    assert row[S.FACT + "date"] == dt.date(2023, 10, 1)


def test_sales_daily_golden_rows(tables):
    p = S.DAILY
    ms = ["sales_value", "payment_value", "gross_value", "gross_sales", "product_qty", "transaction", "refund", "commission"]
    got = {(str(r[p + "date"]), r[p + "order_type"]): tuple(float(r[p + m]) for m in ms)
           for r in S.sales_daily(sales_fact(tables)).collect()}
    assert got == {("2023-10-01", 1): (180, 175, 84.5, 150, 4, 3, 50, 3),
                   ("2023-10-02", 99): (10, 0, 10, 0, 0, 1, 0, 0)}


def test_daily_equals_hourly_summed(tables):
    fact = sales_fact(tables)
    direct = S.sales_daily(fact)
    via_hourly = S.daily_from_hourly(S.sales_hourly(fact))
    assert direct.exceptAll(via_hourly).isEmpty() and via_hourly.exceptAll(direct).isEmpty()


def test_tax_daily_golden_rows(tables):
    fact = X.tax_fact(tables["header"], tables["lines"], tables["extensions"], *WINDOW)
    assert sorted(r[X.FACT + "id_transaction"] for r in fact.collect()) == [1, 2, 4, 7]
    got = {(str(r[X.MART + "date"]), r[X.MART + "base_type"]):
           (float(r[X.MART + "transaction_value"]), float(r[X.MART + "tax_value"]), float(r[X.MART + "tax_product"]))
           for r in X.tax_daily(fact).collect()}
    assert got == {("2023-10-01", 1): (130, 10, 7), ("2023-10-01", 2): (50, 5, 5)}


def test_compliment_golden_row(tables):
    rows = C.compliment_fact(tables["header"], tables["promos"], *WINDOW).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r[C.PREFIX + "transaction_id"] == 7
    assert r[C.PREFIX + "datetime"] == dt.datetime(2023, 9, 30, 20, 0)
    assert r[C.PREFIX + "date"] == dt.date(2023, 10, 1)
    assert r[C.PREFIX + "value"] == Decimal("25.00")
    no = r[C.PREFIX + "no"]
    assert len(no) == 36 and no.count("-") == 4 and no == no.lower()


def test_compliment_id_is_stable(tables):
    a = C.compliment_fact(tables["header"], tables["promos"]).select(C.PREFIX + "no").first()[0]
    b = C.compliment_fact(tables["header"], tables["promos"]).select(C.PREFIX + "no").first()[0]
    assert a == b


def test_merchant_filter_keeps_child_sums(tables):
    all_rows = {r[0]: r for r in sales_fact(tables).collect()}
    one = {r[0]: r for r in sales_fact(tables, merchant=1).collect()}
    assert one == all_rows
    assert sales_fact(tables, merchant=2).isEmpty()
