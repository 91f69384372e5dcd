"""Forecasts, exact comparisons, thresholds and ties on small made-up tables."""

import random
from fractions import Fraction
from itertools import combinations
from statistics import median

from pyspark.sql import functions as F

from tillflow.functions.exact import exact_fraction, wide_product
from tillflow.jobs import attributes, insights, sales
from tillflow.plans.forecast import outlet_forecast
from tillflow.plans.menu import bought_together, menu_engineering, pair_counts
from tillflow.plans.prices import menu_price_benchmark
from tillflow.plans.profit import deal_out
from tillflow.plans.sales import DAILY, OUTLET
from tillflow.plans.staff import cashier_watch, shift_close
from tillflow.schemas import SOURCE_TABLES
from tillflow.sources.tables import Sources
from tillflow.warehouse import Warehouse


def table(spark, name, columns, rows):
    """Rows of a source table with the named columns; the others are null."""
    schema = SOURCE_TABLES[name]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return frame.select(*[(F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def test_fractions_and_wide_products_order_exactly(spark):
    rng = random.Random(2)
    pairs = [(rng.randint(1, 2 ** 39), rng.randint(1, 2 ** 39)) for _ in range(60)]
    pairs += [(2 * a, 2 * b) for a, b in pairs[:20]] + [(10 ** 12 - 1, 10 ** 12), (10 ** 12 - 2, 10 ** 12 - 1)]
    got = spark.createDataFrame(pairs, "a long, b long").withColumn("key", exact_fraction(F.col("a"), F.col("b"))).collect()
    for x, y in combinations(got, 2):
        a, b = Fraction(x.a, x.b), Fraction(y.a, y.b)
        assert (tuple(x.key) < tuple(y.key), tuple(x.key) == tuple(y.key)) == (a < b, a == b)
    big = [(rng.randint(-10 ** 29, 10 ** 29), rng.randint(0, 10 ** rng.randint(1, 29))) for _ in range(60)]
    big += [(a * 5, b) for a, b in big[:9] if abs(a) < 10 ** 28] + [(a, b * 5) for a, b in big[:9] if b < 10 ** 28] + [(-1, 1), (0, 7), (1, 1)]
    frame = spark.createDataFrame([(str(a), str(b)) for a, b in big], "a string, b string")
    got = frame.select("a", "b", wide_product(F.col("a").cast("decimal(30,0)"), F.col("b").cast("decimal(30,0)")).alias("key")).collect()
    for x, y in combinations(got, 2):
        a, b = int(x.a) * int(x.b), int(y.a) * int(y.b)
        assert (tuple(x.key) < tuple(y.key), tuple(x.key) == tuple(y.key)) == (a < b, a == b)


def test_pairs_of_a_large_basket_are_formed_in_parts(spark):
    baskets = [(1, p) for p in range(60)] + [(2, 5), (2, 7), (3, 5), (3, 7), (4, 9)]
    frame = spark.createDataFrame(baskets, "sale long, product long")
    pairs = {(r.product, r.companion): r.together for r in pair_counts(frame, frame.select("product").distinct(), at_once=7).collect()}
    assert pairs == {(a, b): 3 if (a, b) == (5, 7) else 1 for a, b in combinations(range(60), 2)}
    best = bought_together(frame).collect()
    assert [(r.product_id, r.companion_id, r["rank"], r.together) for r in sorted(best)] == [(5, 7, 1, 3), (7, 5, 1, 3)]


def test_products_on_a_threshold_reach_it(spark):
    header = table(spark, "pos_transaction", ["id_transaction", "m_user_id_user", "status", "transaction_purpose"], [("1", "8", "1", "5")])
    columns = ["id_transaction_detail", "transactions_id_transaction", "m_product_id_product", "transaction_detail_jumlah", "transaction_detail_total_price"]
    # quantities 7, 7 and 16: 7 is exactly 70% of the mean; product 1 has exactly the average margin a piece
    lines = table(spark, "transaction_detail", columns, [("1", "1", "1", "7", "21"), ("2", "1", "2", "7", "20.99"), ("3", "1", "3", "16", "48.01")])
    addons = spark.createDataFrame([], SOURCE_TABLES["transaction_addon_detail"])
    assert {r.m_product_id_product: r["class"] for r in menu_engineering(header, lines, addons).collect()} == {1: "star", 2: "plowhorse", 3: "star"}


def test_a_score_of_exactly_three_is_not_flagged(spark):
    columns = ["id_transaction", "m_user_id_user", "transaction_id_kasir_bayar", "status", "transaction_purpose", "transaction_tgl"]

    def flags(n, reversed_, others, others_reversed):
        rows = [(str(i), "1", "7", "0" if i < reversed_ else "1", "5", "2024-01-05 10:00:00") for i in range(n)]
        rows += [(str(n + i), "1", "8", "0" if i < others_reversed else "1", "5", "2024-01-06 10:00:00") for i in range(others)]
        return {r.cashier_id: (r.score, r.flagged) for r in cashier_watch(table(spark, "pos_transaction", columns, rows)).collect()}

    # 9 of 90 sales are reversed: of 9 sales 0.9 are expected, give or take 0.9, and 3.6 would be exactly 3 above; of 36, 3.6 and 1.8: 9
    score, flagged = flags(36, 9, 54, 0)[7]
    assert abs(score - 3) < 1e-9 and not flagged
    score, flagged = flags(35, 9, 55, 0)[7]
    assert score > 3 and flagged


def test_forecast_beats_recent_weeks_and_ignores_later_sales(spark, data_root):
    path = Warehouse.fresh(spark, "forecast_test").path("daily")
    sales.S.sales_daily(sales.build_fact(spark, f"{data_root}/sf0.01")).write.parquet(path)
    daily = spark.read.schema(sales.S.DAILY_SCHEMA).parquet(path)
    got = outlet_forecast(daily, "2023-01-01", "2024-06-02").toPandas()
    past = daily.where(F.col(DAILY + "date").between("2024-05-06", "2024-06-02")).groupBy(*OUTLET, F.weekday(DAILY + "date").alias("weekday"))
    recent = past.agg((F.sum(DAILY + "sales_value") / 4).cast("double").alias("mean")).toPandas()
    got["weekday"] = [d.weekday() for d in got["date"]]
    got = got.merge(recent, "left", [*OUTLET, "weekday"]).fillna({"mean": 0})
    actual = got["actual"].astype(float)
    assert len(got) == 28 * len(got[OUTLET].drop_duplicates()) and got["forecast"].notna().all()
    assert ((got["forecast"] - actual) ** 2).sum() < 0.9 * ((got["mean"] - actual) ** 2).sum()
    known = outlet_forecast(daily.where(F.col(DAILY + "date") <= "2024-06-02"), "2023-01-01", "2024-06-02").toPandas()
    both = got.merge(known, "outer", [*OUTLET, "date"])
    assert (abs(both["forecast_x"] - both["forecast_y"]) <= 1e-9 * both["forecast_x"].abs()).all()


def test_commission_matches_the_monthly_mart(spark, small):
    paid = insights.commission_payout(spark, small).groupBy("m_user_id_user", "year", "month").agg(F.sum("payout").alias("payout"))
    monthly = sales.S.sales_monthly(sales.S.sales_daily(sales.build_fact(spark, small)))
    p = "mart_sales_dashboard_monthly_"
    mart = monthly.groupBy("m_user_id_user", F.col(p + "year").alias("year"), F.col(p + "month").alias("month")).agg(F.sum(p + "commission").alias("payout"))
    key = lambda df: {(r[0], r[1], r[2]): r[3] for r in df.where("payout != 0").collect()}
    assert key(paid) == key(mart) != {}


def test_history_rerun_adds_nothing_and_open_versions_are_the_source(spark, small):
    wh = Warehouse.fresh(spark, "history_test")
    first = attributes.attribute_history(spark, small, warehouse=wh).collect()
    again = attributes.attribute_history(spark, small, warehouse=wh)
    assert sorted(map(str, again.collect())) == sorted(map(str, first)) and len(first) > 0
    source = Sources(spark, small).m_item_attribute
    current = again.where("is_current").select(*source.columns)
    assert current.exceptAll(source).isEmpty() and source.exceptAll(current).isEmpty()


def test_amounts_are_dealt_out_whole(spark):
    rng = random.Random(5)
    groups = {g: (rng.choice([-1, 1]) * rng.randint(0, 10 ** rng.randint(1, 17)), [rng.randint(-2, 10 ** rng.randint(0, 17)) for _ in range(rng.randint(1, 7))])
              for g in range(80)}
    groups |= {90: (100, [1, 1, 1]), 91: (-101, [0, -5, 0]), 92: (7, [None]), 93: (0, [3, 4])}
    rows = [(g, i, w, amount) for g, (amount, weights) in groups.items() for i, w in enumerate(weights)]
    frame = spark.createDataFrame(rows, "g long, i long, w long, amount long").withColumn("amount", F.col("amount").cast("decimal(19,0)"))
    got = {}
    for r in deal_out(frame, ["amount"], "w", "g", "i").collect():
        got.setdefault(r.g, {})[r.i] = int(r.amount)
    for g, (amount, weights) in groups.items():
        weights = [max(w or 0, 0) for w in weights]
        weights = weights if any(weights) else [1] * len(weights)
        exact = [Fraction(abs(amount) * w, sum(weights)) for w in weights]
        shares = [int(x) for x in exact]
        for i in sorted(range(len(weights)), key=lambda i: (shares[i] - exact[i], i))[:abs(amount) - sum(shares)]:
            shares[i] += 1
        assert [got[g][i] for i in range(len(weights))] == [x if amount > 0 else -x for x in shares]


def test_line_profits_add_up_to_the_mart(spark, small):
    f = "raw_mart_sales_dashboard_"
    value = F.expr(" - ".join(f + c for c in ("sales_value", "mdr", "hpp_product", "hpp_addon", "commission")))
    mart = sales.build_fact(spark, small).where(f"not {f}is_refund").select(F.col(f + "id_transaction").alias("id"), value.cast("decimal(38,8)").alias("profit"))
    lines = insights.line_profit(spark, small).groupBy(F.col("id_transaction").alias("id")).agg(F.sum("profit").cast("decimal(38,8)").alias("profit"))
    assert {r.id: r.profit for r in lines.collect()} == {r.id: r.profit for r in mart.collect()} != {}


def test_a_pause_of_exactly_four_hours_is_within_a_shift(spark):
    columns = ["id_transaction", "m_user_id_user", "m_cabang_id_cabang", "transaction_id_kasir_bayar", "status", "transaction_purpose",
               "transaction_tgl_payment", "transaction_total", "transaction_kembalian"]
    times = ["2024-01-05 20:00:00", "2024-01-06 00:00:00", "2024-01-06 04:00:00.000001", "2024-01-06 04:00:00.000001"]
    header = table(spark, "pos_transaction", columns, [(str(i), "1", "2", "3", "1", "5", t, "10", "4") for i, t in enumerate(times)])
    payments = table(spark, "transaction_has_payment_method", ["transaction_id_transaction", "payment_method_id_payment_method",
                     "transaction_has_payment_method_value"], [("0", "1", "7"), ("0", "1", "7"), ("1", "2", "10")])
    got = sorted((str(r.shift_start), str(r.shift_end), r.sales, r.sales_value, r.cash) for r in shift_close(header, payments).collect())
    assert got == [(times[0], times[1], 2, 20, 10), (times[2], times[3], 2, 20, 0)]


def test_median_price_of_even_and_odd_numbers_of_merchants(spark):
    prices = {"tea": [5.0, 1.0, 5.0, 2.0], "rice": [3.0, 9.0, 4.0], "soup": [2.0, 2.0]}
    rows = [(f"{d}{m}", m, f" {d.upper()}\t", [(None, p), (None, p + 1), (None, float("nan")), (None, 0.0)]) for d, ps in prices.items() for m, p in enumerate(ps)]
    rows += [("x", 9, "None", [(None, 1.0)]), ("y", 9, None, [(None, 1.0)]), ("z", 9, "tea", None)]
    frame = spark.createDataFrame(rows, "_id string, merchant_id long, name string, variants array<struct<sku string, price double>>")
    frame = frame.select("*", F.lit(None).cast("boolean").alias("has_active_status"), F.lit(None).cast("timestamp").alias("updated_at"))
    got = {(r.dish, r.merchant_id): (r.price, r.merchants, r.market_price, r.cheaper) for r in menu_price_benchmark(frame).collect()}
    assert got == {(d, m): (p, len(ps), median(ps), sum(q < p for q in ps)) for d, ps in prices.items() for m, p in enumerate(ps)}
