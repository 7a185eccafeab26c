"""Conversation repair against all possible edits, on turns made up for the tests."""

import random
import re

import pytest

from orderlens.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string"


def least_of_all(rows, limit):
    """The least cost and letters among all edits that cost no more than ``limit``."""
    found = []

    def extend(at, roles, cost, letters):
        if cost > limit:
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, letters))
        for role in "ua":
            extend(at, roles + role, cost + 3, letters + "I")
        if at < len(rows):
            initial, fault = rows[at]
            extend(at + 1, roles, cost + 4, letters + "D")
            if fault not in ("b", "d"):
                more = 3 if fault == "t" else 0
                extend(at + 1, roles + (initial or "?"), cost + more, letters + "K")
                for role in "ua":
                    extend(at + 1, roles + role, cost + 3 + more, letters + "R")

    extend(0, "", 0, "")
    return min(found)


def test_edits_are_the_least_of_all():
    draw = random.Random(1)
    for _ in range(300):
        rows = tuple((draw.choice(["s", "u", "u", "a", "a", "x", ""]), draw.choice(["", "", "", "b", "d", "t"])) for _ in range(draw.randint(0, 4)))
        cost, letters = repair.cheapest_edits(rows)
        assert least_of_all(rows, cost) == (cost, letters)


def test_other_costs():
    costs = repair.EditCosts(insert=1, rerole=9, delete=9, truncated=0)
    assert repair.cheapest_edits((("u", ""), ("u", "t")), costs) == (2, "KIKI")


def test_long_conversations_take_time_in_proportion(monkeypatch):
    calls = []
    plain = repair.arcs
    monkeypatch.setattr(repair, "arcs", lambda *given: calls.append(1) or plain(*given))
    counts = []
    for size in (1000, 4000):
        calls.clear()
        repair.cheapest_edits((("u", "t"),) * size)
        counts.append(len(calls))
    assert counts[1] < 4.5 * counts[0]


def test_faults_and_repaired_turns(spark):
    rows = [(1, 3, "assistant", "Cut off"), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 6, "assistant", "Fine. \n"),
            (2, None, None, None), (None, 1, "user", "?"), (3, 1, "system", "Be brief."), (4, 1, "user", "x" * 200_000 + "."), (4, 2, "assistant", "Yes!")]
    found = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (3, 0, 1, 1, 2, 8, "KDDK")
    assert [tuple(t) for t in one.turns] == [("user", "Hello?"), ("assistant", "Fine. \n")]
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].turns) == (0, 1, "D", [])
    assert [tuple(t) for t in found[None].turns] == [("user", "?"), ("assistant", "")]
    assert (found[3].cost, found[3].audit, found[4].cost) == (4, "D", 0)


@pytest.mark.parametrize("rows", [[], [(1, None, None, "")] * 3])
def test_nothing_left(spark, rows):
    extra = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA + ", rows string")
    assert [r.turns for r in repair.repair_conversations(extra).collect()] == [[]] * bool(rows)
