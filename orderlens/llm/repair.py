"""Repair of conversations whose turns are missing, doubled, empty, cut off or out of order.

A sound conversation is empty or an optional system turn followed by pairs of
user and assistant turns. The cheapest way to make one is a shortest path
through a lattice: a node says how many rows have been read and which role came
last, and an arc is an edit. Paths are found by auction. Each node has a price,
never above the cost from there to the end. A path grows by its cheapest arc
while the price of its last node is right; otherwise the price rises and the
path gives the node up. Once the prices have converged, all cheapest repairs run
along tight arcs, whose cost is the difference of two prices, and the least in
the order of letters is read off them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
ROLES = {"u": "user", "a": "assistant"}
#: initial of the last role ("" at the start) -> initials that may follow
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: initials of the last role with which a conversation may end
ENDS = ("", "a")
STATES = list(FOLLOWS)

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<role: string, text: string>>")


@dataclass(frozen=True)
class EditCosts:
    """What edits cost; keeping a row is free. ``truncated`` is added for each cut-off row that stays."""

    insert: int = 3
    rerole: int = 3
    delete: int = 4
    truncated: int = 3


def arcs(rows: tuple[tuple[str, str], ...], node: tuple[int, str], costs: EditCosts) -> list[tuple[str, int, tuple[int, str]]]:
    """The edits possible at ``node`` in the order of their letters: letter, cost and next node.

    ``rows`` has the initial of each row's role and its fault: ``b`` (blank),
    ``d`` (duplicate), ``t`` (truncated) or nothing.
    """
    at, last = node
    new = FOLLOWS[last][-1]  # the one role of user and assistant that may come next
    found = [("I", costs.insert, (at, new))]
    if at < len(rows):
        role, fault = rows[at]
        found.insert(0, ("D", costs.delete, (at + 1, last)))
        if fault not in ("b", "d"):
            more = costs.truncated if fault == "t" else 0
            if role and role in FOLLOWS[last]:
                found.append(("K", more, (at + 1, role)))
            found.append(("R", costs.rerole + more, (at + 1, new)))
    return found


def converged_prices(rows: tuple[tuple[str, str], ...], costs: EditCosts) -> dict[tuple[int, str], int]:
    """The least cost from each node to the end, by auction.

    Paths start at every node, from the last row backwards, and end at the
    first node whose price is known to be right. The prices of a row start at the
    least price of the row after it, which no path can go below. So the work is in
    proportion to the number of rows.
    """
    prices = {(len(rows), last): 0 for last in STATES}
    settled = {(len(rows), last) for last in ENDS}
    for origin in [(at, last) for at in range(len(rows), -1, -1) for last in STATES]:
        if origin not in prices:
            least = min(prices[(origin[0] + 1, last)] for last in STATES)
            prices.update({(origin[0], last): least for last in STATES})
        path = [origin]
        while path[-1] not in settled:
            node = path[-1]
            price, following = min((cost + prices[after], after) for _, cost, after in arcs(rows, node, costs))
            if price > prices[node]:
                prices[node] = price
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
        settled.update(path)
    return prices


def cheapest_edits(rows: tuple[tuple[str, str], ...], costs: EditCosts = EditCosts()) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; of several, the least in ASCII order.
    K keeps a row, D deletes it, R gives it the role that is due, I inserts a turn."""
    prices = converged_prices(rows, costs)
    node, letters = (0, ""), []
    while node[0] < len(rows) or node[1] not in ENDS:
        letter, node = next((letter, after) for letter, cost, after in arcs(rows, node, costs)
                            if prices[node] == cost + prices[after])
        letters.append(letter)
    return prices[(0, "")], "".join(letters)


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The roles and texts after the edits; inserted turns are empty."""
    left, done, last = iter(turns), [], ""
    for letter in letters:
        role, text = next(left) if letter != "I" else ("", "")
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES[FOLLOWS[last][-1]]
        done.append((role, text))
        last = role[0]
    return done


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn: blank, duplicate of an earlier one, or truncated."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].rstrip(BLANKS)
        faults.append("b" if not said else "d" if turn in seen else "" if said.endswith(SENTENCE_ENDS) else "t")
        seen.add(turn)
    return faults


def repair(rows: list[dict], find_edits: Callable = cheapest_edits) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, whose rows are in order."""
    turns = [(row["role"], row["text"]) for row in rows]
    faults = find_faults(turns)
    initials = [role[:1] for role, _ in turns]
    numbers = {row["turn"] for row in rows} - {None}
    cost, letters = find_edits(tuple(zip(initials, faults)))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": letters,
        "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, letters)],
    }


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Rows are taken by turn, nulls first, ties by role and text; repeated rows are
    duplicates. ``gaps`` counts turn numbers that are missing between the least and
    the greatest, ``illegal`` neighbours whose roles may not follow each other. Null
    roles and texts count as empty; rows without ``conv_id`` form one conversation.
    A conversation must fit in a row.
    """
    empty = F.lit("")
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("rows"))
    schema = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                        ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # many short conversations have the same roles and faults
        find_edits = lru_cache(maxsize=20_000)(lambda shape: cheapest_edits(shape, costs))
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"conv_id": row["conv_id"], **repair(row["rows"], find_edits)} for row in batch.to_pylist()], schema)

    return rows.select(F.col("conv_id").cast("long").alias("conv_id"), "rows").mapInArrow(repaired, RESULT)
