"""Data-quality checks on the source tables: rule breaks, orphans, duplicates, late rows, replica drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.scalars import after_epoch, json_object
from tillflow.operators.filters import valid_sale
from tillflow.operators.relational import dealt_by_key

HEADER_RULES = ["epoch_time", "bad_type_detail", "null_refund", "null_receipt", "paid_before_sale"]


def is_json_object(text) -> F.Column:
    """True for text that parses as one JSON object."""
    return json_object(text).isNotNull()


def header_rule_breaks(header: DataFrame) -> DataFrame:
    """Every header with the names of the source rules it breaks (in rule order); NULL-free array."""
    detail = F.col("transaction_type_detail")
    rules = {
        "epoch_time": ~after_epoch(F.col("transaction_tgl")),
        "bad_type_detail": ~(detail.isNull() | (F.trim(detail) == "") | is_json_object(detail)),
        "null_refund": F.col("transaction_refund").isNull(),
        "null_receipt": F.col("transaction_no_nota").isNull(),
        "paid_before_sale": F.col("transaction_tgl_payment") < F.col("transaction_tgl"),
    }
    flags = [F.when(F.coalesce(rules[name], F.lit(False)), F.lit(name)) for name in HEADER_RULES]
    return header.withColumn("reasons", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def late_arrivals(header: DataFrame, run_hour: int = 1) -> DataFrame:
    """Valid sales written after the daily run for their date had started (local day+1 at ``run_hour``)."""
    h = header.where(valid_sale() & after_epoch(F.col("transaction_tgl")))
    sale_date = F.to_date("transaction_tgl")
    run_start = F.to_timestamp_ntz(F.date_add(sale_date, 1)) + F.make_dt_interval(F.lit(0), F.lit(run_hour))
    return (h.where(F.col("updatedate") > run_start)
            .select("id_transaction", "m_user_id_user", "m_cabang_id_cabang", sale_date.alias("sale_date"),
                    F.col("updatedate").alias("arrived_at"),
                    F.datediff(F.to_date("updatedate"), sale_date).cast("int").alias("days_late")))


def orphan_children(children: dict[str, tuple[DataFrame, str]], parents: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose parent id is missing, counted per (child table, parent id).

    ``children`` maps a table name to (rows, foreign key column, parent name);
    ``parents`` maps a parent name to a one-column DataFrame of its ids.
    """
    parts = []
    for name, (rows, fk, parent) in children.items():
        ids = parents[parent].withColumnRenamed(parents[parent].columns[0], fk)
        rows, ids = dealt_by_key((rows.select(fk), fk), (ids, fk))
        # counted before the join, so that many rows of one lost parent are not sorted
        counted = rows.groupBy(fk).agg(F.count(F.lit(1)).alias("rows")).join(ids, fk, "left_anti")
        parts.append(counted.select(F.lit(name).alias("child_table"), F.col(fk).alias("parent_id"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_child_rows(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Identical repeated rows (NULL equal to NULL) per child table and transaction."""
    parts = []
    for name, (rows, fk) in tables.items():
        counted = rows.groupBy(*rows.columns).count().where(F.col("count") > 1)
        parts.append(counted.groupBy(F.col(fk).alias("transaction_id"))
                     .agg(F.count(F.lit(1)).alias("groups"), F.sum(F.col("count") - 1).cast("long").alias("extra_rows"))
                     .select(F.lit(name).alias("child_table"), "transaction_id", "groups", "extra_rows"))
    return reduce(DataFrame.unionByName, parts)


def replica_diff(source: DataFrame, replica: DataFrame, key: str = "id", ignore=("replicated_at",)) -> DataFrame:
    """Ids missing on either side, and ids whose shared columns differ (NULL equals NULL)."""
    shared = [c for c in source.columns if c != key and c in replica.columns and c not in ignore]
    s = source.select(key, *[F.col(c).alias(f"s_{c}") for c in shared], F.lit(True).alias("in_s"))
    r = replica.select(key, *[F.col(c).alias(f"r_{c}") for c in shared], F.lit(True).alias("in_r"))
    j = s.join(r, key, "full_outer")
    changed = F.filter(F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in shared]),
                       lambda x: x.isNotNull())
    status = (F.when(F.col("in_r").isNull(), F.lit("missing_in_replica"))
              .when(F.col("in_s").isNull(), F.lit("missing_in_source"))
              .when(F.size(changed) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    out = j.select(key, status.alias("status"),
                   F.when(F.col("in_s").isNotNull() & F.col("in_r").isNotNull(), changed).otherwise(empty)
                   .alias("changed_columns"))
    return out.where(F.col("status").isNotNull())


def split_bill_roots(header: DataFrame, checkpoint=None) -> DataFrame:
    """Follow parent receipts from every split bill to the end of its chain.

    Each round joins the still-open chains to the receipt index once, so the
    number of rounds is the longest chain; each round's open chains are
    checkpointed (reliably, to the shared checkpoint folder) so the plan and
    the recovery path stay one round long.  A chain stops at a header without a
    parent, at a parent text no header carries, or before a receipt it has
    already visited.
    """
    parent = F.col("transaction_no_nota_parent")
    index = (header.where(F.col("transaction_no_nota").isNotNull())
             .groupBy(F.col("transaction_no_nota").alias("nota"))
             .agg(F.min_by(parent, F.col("id_transaction")).alias("next_parent")))
    open_ = header.where(parent.isNotNull() & (parent != "")).select(
        "id_transaction", F.col("transaction_no_nota").alias("cur"), parent.alias("nxt"),
        F.array_compact(F.array(F.col("transaction_no_nota"))).alias("seen"), F.lit(0).alias("depth"))
    done_parts = []
    keep = checkpoint or (lambda df: df.checkpoint())
    index = keep(index)
    state = keep(open_)
    while not state.isEmpty():
        stop_here = F.col("nxt").isNull() | (F.col("nxt") == "") | F.array_contains(F.col("seen"), F.col("nxt"))
        done_parts.append(state.where(stop_here).select("id_transaction", F.col("cur").alias("root_no_nota"),
                                                        "depth"))
        stepping = state.where(~stop_here).join(index, F.col("nxt") == F.col("nota"), "left")
        done_parts.append(stepping.where(F.col("nota").isNull()).select(
            "id_transaction", F.col("nxt").alias("root_no_nota"), (F.col("depth") + 1).alias("depth")))
        state = keep(stepping.where(F.col("nota").isNotNull()).select(
            "id_transaction", F.col("nxt").alias("cur"), F.col("next_parent").alias("nxt"),
            F.array_append(F.col("seen"), F.col("nxt")).alias("seen"), (F.col("depth") + 1).alias("depth")))
    if not done_parts:
        return state.select("id_transaction", F.col("cur").alias("root_no_nota"), F.col("depth").cast("int"))
    result = reduce(DataFrame.unionByName, done_parts)
    return result.select("id_transaction", "root_no_nota", F.col("depth").cast("int"))


def paid_vs_payments(header: DataFrame, payments: DataFrame) -> DataFrame:
    """Valid paid sales whose recorded paid amount differs from the sum of their payment rows.

    Payments are summed per transaction before the join (repeated rows all
    count); a paid sale with no payment rows compares against 0.
    """
    h = header.where(valid_sale() & F.col("transaction_paid").isNotNull())
    per = (payments.groupBy(F.col("transaction_id_transaction").alias("id_transaction"))
           .agg(F.sum("transaction_has_payment_method_value").alias("payments_value"),
                F.count(F.lit(1)).alias("payment_rows")))
    j = h.join(per, "id_transaction", "left")
    value = F.coalesce(F.col("payments_value"), F.lit(0)).cast("decimal(38,2)")
    return (j.select("id_transaction", "m_user_id_user", "m_cabang_id_cabang",
                     F.to_date("transaction_tgl").alias("sale_date"),
                     F.col("transaction_paid").cast("decimal(38,2)").alias("paid"), value.alias("payments_value"),
                     F.coalesce(F.col("payment_rows"), F.lit(0)).alias("payment_rows"))
            .where(F.col("paid") != F.col("payments_value"))
            .withColumn("difference", F.col("paid") - F.col("payments_value")))
