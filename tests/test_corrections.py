"""Corrections applied to stored marts, with a batch that breaks off and a change that arrives late."""

import pytest

from tests.test_insights import table
from tillflow.plans import sales as S
from tillflow.plans.changes import corrected_headers
from tillflow.schemas import SOURCE_TABLES
from tillflow.sources.tables import Sources
from tillflow.streaming import corrections
from tillflow.warehouse import Warehouse

HEADER = ["id_transaction", "m_user_id_user", "m_cabang_id_cabang", "status", "transaction_purpose", "transaction_tgl", "transaction_total", "updatedate"]
FEED = ["delivery_no", "log_position", "op", *HEADER]


def sale(i, day, total, status="1"):
    return (str(i), "1", "2", status, "5", f"2024-01-0{day} 10:00:00", str(total), "2024-02-01 00:00:00")


def test_a_batch_that_broke_off_is_completed_by_the_next_run(spark, tmp_path, monkeypatch):
    data = str(tmp_path)
    for name in ("transaction_detail", "transaction_addon_detail", "transaction_commission", "transaction_has_payment_method"):
        spark.createDataFrame([], SOURCE_TABLES[name]).write.parquet(f"{data}/{name}.parquet")
    table(spark, "pos_transaction", HEADER, [sale(1, 1, 10), sale(2, 1, 20), sale(3, 2, 30)]).write.parquet(f"{data}/pos_transaction.parquet")
    feed = [("1", "50", "update", *sale(1, 3, 11)), ("2", "51", "delete", "2", *[None] * 7), ("3", "52", "upsert", *sale(3, 2, 99)),
            ("4", "40", "update", *sale(2, 1, 77)), ("5", "53", "insert", *sale(4, 2, 5)), ("6", "54", "update", *sale(4, 2, 5, "0"))]
    batches = [table(spark, "transaction_changes", FEED, rows) for rows in (feed[:3], feed[3:])]
    wh = Warehouse.fresh(spark, "corrections_test")
    corrections.load_sales_marts(spark, data, wh)

    def fail(*_):
        raise OSError("lost")

    with monkeypatch.context() as m:
        m.setattr(corrections, "rebuild_sales_dates", fail)
        with pytest.raises(OSError):
            corrections.apply_corrections(spark, batches[0], 0, data, wh)
    for number, batch in enumerate(batches):
        corrections.apply_corrections(spark, batch, number, data, wh)
    src = Sources(spark, data)
    fact = S.sales_fact(corrected_headers(src.pos_transaction, batches[0].union(batches[1])), src.transaction_detail,
                        src.transaction_addon_detail, src.transaction_commission, src.transaction_has_payment_method)
    daily = sorted(map(str, wh.table("sales_daily").read().collect()))
    assert daily == sorted(map(str, S.sales_daily(fact).collect())) and len(daily) == 2
    assert [r.delivery_no for r in corrections.malformed_changes(wh).read().collect()] == [3]


def test_dates_are_rewritten_once_for_all_micro_batches_of_a_run(spark, tmp_path, monkeypatch):
    data = str(tmp_path)
    for name in ("transaction_detail", "transaction_addon_detail", "transaction_commission", "transaction_has_payment_method"):
        spark.createDataFrame([], SOURCE_TABLES[name]).write.parquet(f"{data}/{name}.parquet")
    table(spark, "pos_transaction", HEADER, [sale(1, 1, 10), sale(2, 1, 20)]).write.parquet(f"{data}/pos_transaction.parquet")
    wh, rewritten, rebuild = Warehouse.fresh(spark, "corrections_test"), [], corrections.rebuild_sales_dates
    monkeypatch.setattr(corrections, "rebuild_sales_dates", lambda wh, dates: (rewritten.append(sorted(map(str, dates))), rebuild(wh, dates)))
    for change in (("1", "50", "update", *sale(1, 2, 11)), ("2", "51", "update", *sale(1, 3, 12)), ("3", "52", "update", *sale(2, 1, 21))):
        table(spark, "transaction_changes", FEED, [change]).coalesce(1).write.mode("append").parquet(wh.path("landing"))
    for _ in range(2):
        corrections.stream_corrections(spark, wh.path("landing"), data, wh, wh.path("checkpoint"))
    assert rewritten == [["2024-01-01", "2024-01-03"]]
    daily = {str(r[S.DAILY + "date"]): int(r[S.DAILY + "sales_value"]) for r in wh.table("sales_daily").read().collect()}
    assert daily == {"2024-01-01": 21, "2024-01-03": 12}
    assert corrections.waiting_changes(wh).read().isEmpty()
