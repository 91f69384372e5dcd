"""Conversation repair against a search through all edits."""

import itertools
import re
from functools import lru_cache

from tillflow.llm.conversations import cheapest_edits, find_faults, repaired_turns, repairs

SCHEMA = "conv_id long, turn long, role string, text string"


def brute(letters):
    """The cheapest edits of all, the first in ASCII among equals, by trying every edit at every turn."""
    @lru_cache(None)
    def best(i, roles, inserts):
        options = []
        if i == len(letters):
            if re.fullmatch("(s?(ua)+)?", roles):
                options.append((0, ""))
        else:
            c, extra = letters[i], 5 if letters[i].isupper() else 0
            steps = [(2, "D", "")]
            if c != "x":
                steps += [(extra, "K", c.lower() if c.lower() in "sua" else "?")] + [(1 + extra, "R", r) for r in "ua"]
            options += [(cost + more, edit + rest) for cost, edit, r in steps for more, rest in best(i + 1, roles + r, inserts)]
        if inserts:
            options += [(5 + more, "I" + rest) for r in "ua" for more, rest in best(i, roles + r, inserts - 1)]
        return [min(options)] if options else []

    return best(0, "", 2)[0]


def test_edits_match_a_search_through_all():
    for n in range(5):
        for letters in itertools.product("suaxUA-", repeat=n):
            cost, edits = cheapest_edits("".join(letters))
            assert (cost, "".join(e for _, e, _ in edits)) == brute("".join(letters)), letters


def test_long_conversations_need_no_edits_where_they_are_good():
    cost, edits = cheapest_edits("s" + "ua" * 20_000)
    assert cost == 0 and len(edits) == 40_001
    cost, edits = cheapest_edits("ua" * 5_000 + "a" + "ua" * 5_000)
    assert (cost, "".join(e for _, e, _ in edits)) == (2, "K" * 9_999 + "D" + "K" * 10_001)


# chat turns made up for the test
TURNS = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 1, "assistant", "Yes!"), (1, 4, "user", "So?"), (1, 5, "user", "Cut of"),
         (2, None, "system", "Be kind. "), (2, 3, "user", None), (3, 1, None, "Who?"), (3, 2, "tool", "Me.\n"),
         (None, 1, "user", "A."), (None, 2, "assistant", "B."), (4, 1, "user", " \t"), (5, 0, "assistant", "Late."), (5, 1, "user", "x" * 100_000 + ".")]


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "1 at", "2 fault")
    faults = find_faults(turns)
    found = repairs(faults)
    got = {r.conv_id: r for r in found.collect()}
    measures = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in got.items()}
    assert measures[1][:5] == (2, 0, 1, 1, 2)
    for c, letters in {1: "uaxuU", 2: "sx", 3: "--", None: "ua", 4: "x", 5: "au"}.items():
        assert (measures[c][5], measures[c][6]) == brute(letters), c
    assert measures[2][:5] == (0, 1, 0, 0, 0) and measures[3][:5] == (0, 0, 0, 0, 1)
    rows = sorted((r.place, r.role, r.text) for r in repaired_turns(faults, found).where("conv_id is null").collect())
    assert rows == [(0, "user", "A."), (1, "assistant", "B.")]
    rows = sorted((r.place, r.role, r.text) for r in repaired_turns(faults, found).where("conv_id = 3").collect())
    assert rows == [(0, "user", "Who?"), (1, "assistant", "Me.\n")]
    for c in (1, 2, 3, 4, 5):
        roles = "".join(r.role[0] for r in sorted(repaired_turns(faults, found).where(f"conv_id = {c}").collect()))
        assert re.fullmatch("(s?(ua)+)?", roles), (c, roles)


def test_empty_table(spark):
    faults = find_faults(spark.createDataFrame([], SCHEMA))
    assert repairs(faults).collect() == [] and repaired_turns(faults, repairs(faults)).collect() == []
