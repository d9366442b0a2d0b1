"""Repairs against a brute-force search, whole and in stretches, on made-up conversations."""

import hashlib
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.conversation_repair import (START, choose_states, lightest_repair, passage_costs, repair_conversations,
                                                summarize_repairs)


@cache
def cheapest(marks, roles=""):
    """Every edit tried at every turn, as long as the edited roles can still fit the pattern."""
    found = []
    if not marks and re.fullmatch(r"(s?(ua)+)?", roles):
        found.append((0, ""))
    ways = [(3, "I", r, marks) for r in "ua"] if len(roles) < 14 else []
    if marks:
        first, rest = marks[0], marks[1:]
        late = 3 if first.isupper() else 0
        ways.append((4, "D", "", rest))
        if first != "-":
            ways += [(late, "K", first.lower(), rest)] + [(3 + late, "R", r, rest) for r in "ua"]
    for price, edit, role, rest in ways:
        if re.fullmatch(r"s?(ua)*u?", roles + role) and (role or edit == "D"):
            more = cheapest(rest, roles + role)
            if more:
                found.append((price + more[0], edit + more[1]))
    return min(found, default=None)


def test_cheapest_edits():
    r = random.Random(1)
    for _ in range(150):
        marks = "".join(r.choice("suauaUASx-") for _ in range(r.randint(0, 5)))
        assert lightest_repair(marks) == cheapest(marks), marks


def test_stretches_cost_what_the_whole_costs():
    r = random.Random(2)
    for _ in range(80):
        marks = "".join(r.choice("suauauaUAx-") for _ in range(r.randint(1, 40)))
        cuts = [0, *sorted(r.sample(range(1, len(marks)), min(len(marks) - 1, 3))), len(marks)]
        parts = [marks[a:b] for a, b in zip(cuts, cuts[1:])]
        states = choose_states([passage_costs(p) for p in parts])
        done = [lightest_repair(p, a, b if k < len(parts) - 1 else None) for k, (p, (a, b)) in enumerate(zip(parts, states))]
        assert states[0][0] == START
        assert (sum(c for c, _ in done), "".join(e for _, e in done)) == lightest_repair(marks), marks


ROWS = [  # made-up conversations: (conversation, turn, role, text)
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."),
    (2, 0, "user", "Is it"), (2, 2, "assistant", "No!\n"), (2, 2, "assistant", "No!\n"), (2, 5, "tool", " \t"),
    (3, None, "assistant", "One."), (3, 4, None, "Two."), (3, 4, "user", None),
    (None, 1, "user", "lost."), (4, 7, "", ""),
] + [(5, i, ["user", "assistant"][i % 2], f"Turn {i % 9}, {i}." if i % 7 else "same.") for i in range(60)]


@pytest.mark.parametrize("most_turns", [1000, 4])
def test_conversations(spark, most_turns):
    turns = spark.createDataFrame([(*row, 0, "x") for row in ROWS],
                                  "conv_id long, turn long, role string, text string, cost int, steps string")
    got = {r.conv_id: r for r in summarize_repairs(repair_conversations(turns.repartition(3), most_turns=most_turns)).collect()}
    digest = {k: hashlib.sha256(t.encode()).hexdigest() for k, t in {
        1: "system:Be brief.\nuser:Hello?\nassistant:Yes.", 2: "user:Is it\nassistant:No!\n",
        3: "user:One.\nassistant:Two.", 4: ""}.items()}
    assert tuple(got[1]) == (1, 0, 0, 0, 0, 0, 0, "KKK", digest[1])
    assert tuple(got[2]) == (2, 3, 1, 1, 1, 2, 11, "KKDD", digest[2])
    # The turn without a number comes first; an empty role sorts before "user".
    assert tuple(got[3])[:6] == (3, 0, 1, 0, 0, 2) and got[3].cost == 10 and got[3].audit == "RRD"
    assert got[3].repaired_sha256 == digest[3]
    assert tuple(got[4]) == (4, 0, 1, 0, 0, 0, 4, "D", digest[4])
    said, marks = set(), ""
    for _, _, role, text in ROWS[12:]:
        marks += "-" if (role, text) in said else role[0]
        said.add((role, text))
    assert (got[5].cost, got[5].audit) == lightest_repair(marks) and got[5].duplicate == marks.count("-")
    assert len(got) == 5


def test_no_turns(spark):
    none = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").where(F.lit(False))
    assert summarize_repairs(repair_conversations(none)).count() == 0
