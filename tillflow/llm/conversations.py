"""Repair the order of roles in conversations with the fewest edits.

A good conversation may open with a system turn and then changes between user and assistant, the assistant last.  Spark
orders the turns and finds their faults; of each conversation only one letter a turn goes into the search for the edits,
and its result is joined to the turns again, so texts are never gathered.  The search needs the costs of all later turns
at each turn.  It keeps those at about as many turns as lie between two of them (checkpoints), and computes the rest
again, stretch by stretch, while it walks forward and picks the edits.
"""

from __future__ import annotations

from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
NEVER = 1 << 60
#: States: nothing kept yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that each state calls for, which is a user's but after another user's.
NEXT = (USER, USER, ASSISTANT, USER)
#: A turn's letter: its role's initial ("-" for any other), in upper case if it is truncated; "x" if it has to go.
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
MUST_GO = "x"
REPAIR = "audit string, cost long, edits array<struct<at:long,edit:string,role:string>>"


def _costs_before(letter: str, after: list[int]) -> list[int]:
    """The cost from each state on before a turn, from the costs after it."""
    costs = [DELETE + c for c in after]
    if letter != MUST_GO:
        extra = TRUNCATED if letter.isupper() else 0
        role = ROLES.get(letter.lower())
        for state, following in enumerate(NEXT):
            costs[state] = min(costs[state], REROLE + extra + after[following])
            if role == following or (state == START and role == SYSTEM):
                costs[state] = min(costs[state], KEEP + extra + after[role])
    return _with_inserts(costs)


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):  # two inserts lead back to the same state
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return costs


def cheapest_edits(letters: str) -> tuple[int, list[tuple[int | None, str, int]]]:
    """The least cost, and (turn, edit, state after it) of each edit; of equally cheap edits those that come first in ASCII.

    An edit's letter is K (keep), R (give the role called for), D (delete) or I (insert an empty turn, which has no number).
    """
    n, step = len(letters), isqrt(len(letters)) + 1
    costs = _with_inserts([0, NEVER, NEVER, 0])
    checkpoints = {n: costs}
    for i in range(n - 1, -1, -1):
        costs = _costs_before(letters[i], costs)
        if i % step == 0:
            checkpoints[i] = costs
    total, state, edits = costs[START], START, []
    for start in range(0, n + 1, step):
        end = min(start + step, n)
        block = [checkpoints[end]]
        for i in range(end - 1, start - 1, -1):
            block.append(_costs_before(letters[i], block[-1]))
        for i in range(start, min(start + step, n + 1)):
            here, after = block[end - i], block[end - i - 1] if i < end else None
            while True:
                left, following = here[state], NEXT[state]
                if i < n and left == DELETE + after[state]:
                    edits.append((i, "D", state))
                elif left == INSERT + here[following]:
                    state = following
                    edits.append((None, "I", state))
                    continue
                elif i < n:
                    role = ROLES.get(letters[i].lower())
                    extra = TRUNCATED if letters[i].isupper() else 0
                    kept = (role == following or (state == START and role == SYSTEM)) and left == KEEP + extra + after[role]
                    state = role if kept else following
                    edits.append((i, "K" if kept else "R", state))
                break
    return total, edits


def _repairs(letters: pd.Series) -> pd.DataFrame:
    rows = []
    for own in letters:
        cost, edits = cheapest_edits(own)
        rows.append(("".join(e for _, e, _ in edits), cost,
                     [{"at": at, "edit": e, "role": {USER: "user", ASSISTANT: "assistant"}.get(state)} for at, e, state in edits]))
    return pd.DataFrame(rows, columns=["audit", "cost", "edits"])


def find_faults(turns: DataFrame) -> DataFrame:
    """The turns with ``at``, their number in the conversation from 0, ``fault`` and ``misplaced``.

    ``fault`` is the first that holds: ``blank`` (nothing but ASCII white space, or null), ``duplicate`` (an earlier turn has
    this role and text), ``truncated`` (the last other character is not a full stop, ! or ?), or null.  ``misplaced`` tells
    whether the role may not follow that of the turn before.  Turns are in the order of ``turn``, nulls first, and those alike
    in that by role and text.  A null ``conv_id`` is a conversation of its own.
    """
    order = [F.asc_nulls_first("turn"), F.asc_nulls_first("role"), F.asc_nulls_first("text")]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    said = Window.partitionBy("conv_id", "role", "text").orderBy(*order)
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    fault = (F.when(F.coalesce(end, F.lit("")) == "", "blank").when(F.col("_said") > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    follows = F.concat(F.lag(initial).over(conversation), initial).isin("su", "ua", "au")
    return (turns.select("conv_id", "turn", "role", "text", (F.row_number().over(conversation) - 1).cast("long").alias("at"),
                         F.coalesce(~follows, F.lit(False)).alias("misplaced"))
            .withColumn("_said", F.row_number().over(said)).withColumn("fault", fault).drop("_said"))


def _letter() -> Column:
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin(*ROLES), initial).otherwise("-")
    # "-" has no upper case, so a truncated turn of another role has a letter of its own
    return (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .when(F.col("fault") == "truncated", F.when(role == "-", "O").otherwise(F.upper(role))).otherwise(role))


def repairs(faults: DataFrame) -> DataFrame:
    """For each conversation of ``find_faults``: its faults by kind, ``gaps`` in the turn numbers, ``audit``, ``cost`` and ``edits``."""
    count = lambda c: F.count_if(c).alias
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", _letter().alias("letter")))), lambda t: t.letter), "")
    found = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[count(F.col("fault") == kind)(kind) for kind in ("blank", "duplicate", "truncated")],
        count(F.col("misplaced"))("illegal"), letters.alias("letters"))
    return found.withColumn("repair", F.pandas_udf(_repairs, REPAIR)("letters")).select("*", "repair.*").drop("letters", "repair")


def repaired_turns(faults: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` from 0, ``edit``, ``role`` and ``text``.

    ``faults`` comes from ``find_faults`` and ``found`` from ``repairs``.  Inserted turns have an empty text.
    """
    edits = found.select(F.col("conv_id").alias("_conv"), F.posexplode("edits").alias("place", "_e")).where("_e.edit != 'D'")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("at") == F.col("_e.at"))
    role = F.when(F.col("_e.edit") == "K", F.col("role")).otherwise(F.col("_e.role"))
    return edits.join(faults.select("conv_id", "at", "role", "text"), same, "left").select(
        F.col("_conv").alias("conv_id"), F.col("place").cast("long"), F.col("_e.edit").alias("edit"), role.alias("role"),
        F.when(F.col("_e.edit") == "I", "").otherwise(F.col("text")).alias("text"))
