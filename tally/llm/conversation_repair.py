"""Repair the turn structure of damaged chat conversations at the least cost.

A well-formed conversation has an optional system message and then pairs of a user and an
assistant message.  A damaged one is repaired by keeping, deleting or re-labelling its
messages and by inserting empty ones.  Each way to do so is a path through a lattice of
(messages done, last role) with small integer costs, and the cheapest path is found with
the auction algorithm:  every node has a price, never more than the cost of an arc plus
the price at its end.  A path grows from its last node along an arc that meets this
bound, and where none does, the node's price rises and the path shrinks by that node.

Paths start from late messages first and end as soon as they meet a node whose price is
final; earlier prices begin at the least of these.  So the work grows with the length of a conversation and not with its square.
Arcs between final prices that meet the bound are exactly those of cheapest repairs;
following the first letter at each node gives the alphabetically first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELABEL_COST = 3
DELETE_COST = 4
INSERT_COST = 3
#: What it costs to leave a message whose end is missing in a conversation.
TRUNCATED_COST = 3
#: Paths start from every so many messages, the last ones first.
ORIGIN_STEP = 16

#: Role that follows the last one; nothing, or only a system message, comes before a user.
_NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
_ORDER = {"su", "ua", "au"}
_SPACES = " \t\n\x0b\x0c\r"

Node = tuple[int, str]


@cache
def _arcs(initial: str | None, fault: str, last: str) -> list[tuple[str, int, int, str]]:
    """Edits possible after role ``last``: letter, cost, messages done and the new last role.

    ``initial`` begins the role of the next message; it is None after the last message.
    """
    expected = _NEXT_ROLE[last][0]
    arcs = [("I", INSERT_COST, 0, expected)]
    if initial is not None:
        arcs.append(("D", DELETE_COST, 1, last))
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            arcs.append(("R", RELABEL_COST + extra, 1, expected))
            if initial == expected or (initial == "s" and last == ""):
                arcs.append(("K", extra, 1, initial))
    return sorted(arcs)


class _Prices:
    """Prices of all nodes of one conversation's lattice."""

    def __init__(self, messages: tuple[tuple[str, str], ...]) -> None:
        self.messages = [*messages, (None, "")]
        end = len(messages)
        self.final = {(end, ""), (end, "a")}
        self.price = {(end, last): 0 for last in _NEXT_ROLE}
        while True:
            for last in _NEXT_ROLE:
                self.settle((end, last))
            if end == 0:
                break
            # No path from before this point costs less than the cheapest one from it.
            bound, start = min(self.price[end, last] for last in _NEXT_ROLE), max(0, end - ORIGIN_STEP)
            self.price |= {(place, last): bound for place in range(start, end) for last in _NEXT_ROLE}
            end = start

    def arcs(self, node: Node) -> list[tuple[str, int, Node]]:
        place, last = node
        return [(edit, cost, (place + done, role)) for edit, cost, done, role in _arcs(*self.messages[place], last)]

    def settle(self, origin: Node) -> None:
        """Make the price of ``origin`` the cost of its cheapest path to the end."""
        path = [origin]
        while path[-1] not in self.final:
            node = path[-1]
            bound, following = min((cost + self.price[end], end) for _, cost, end in self.arcs(node))
            if self.price[node] == bound:
                path.append(following)
            else:
                self.price[node] = bound
                if len(path) > 1:
                    path.pop()
        self.final.update(path)

    def first_cheapest(self) -> Iterator[tuple[str, str]]:
        """Edits of the cheapest repair, each with the role before it."""
        node = (0, "")
        while node[0] < len(self.messages) - 1 or node[1] not in ("", "a"):
            for edit, cost, end in self.arcs(node):
                if self.price[node] == cost + self.price[end]:
                    self.settle(end)
                    if self.price[node] == cost + self.price[end]:
                        yield edit, node[1]
                        node = end
                        break


@lru_cache(maxsize=4096)
def cheapest_repair(messages: tuple[tuple[str, str], ...]) -> tuple[int, list[tuple[str, str]]]:
    """Cost and edits of the cheapest repair; of several, the alphabetically first.

    Answers are remembered, since most conversations have one of few shapes.

    ``messages`` has the first letter of each role and the message's fault (``blank``,
    ``duplicate``, ``truncated`` or empty).  An edit is a letter, K(eep), R(elabel),
    D(elete) or I(nsert), with the role that a relabelled or inserted message gets.
    """
    prices = _Prices(messages)
    return prices.price[0, ""], [(edit, _NEXT_ROLE[last]) for edit, last in prices.first_cheapest()]


def find_faults(turns: list[dict]) -> list[str]:
    """First fault of each message, empty where there is none."""
    faults, seen = [], set()
    for turn in turns:
        text, message = (turn["text"] or "").rstrip(_SPACES), (turn["role"], turn["text"])
        faults.append(
            "blank" if not text else "duplicate" if message in seen else "" if text[-1] in ".!?" else "truncated"
        )
        seen.add(message)
    return faults


def repair(turns: list[dict]) -> dict:
    """Report on one conversation, given in order, and its repaired messages."""
    faults = find_faults(turns)
    initials = [(turn["role"] or "")[:1] for turn in turns]
    numbers = {turn["turn"] for turn in turns} - {None}
    cost, edits = cheapest_repair(tuple(zip(initials, faults, strict=True)))
    repaired, rest = [], iter(turns)
    for edit, role in edits:
        turn = {"role": role, "text": ""} if edit == "I" else next(rest)
        if edit != "D":
            repaired.append({"role": turn["role"] if edit == "K" else role, "text": turn["text"]})
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(first + second not in _ORDER for first, second in zip(initials, initials[1:])),
        "cost": cost,
        "audit": "".join(edit for edit, _ in edits),
        "repaired": repaired,
    }


_REPORT = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [{"conv_id": row["conv_id"]} | repair(row["turns"]) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, _REPORT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired messages of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken by number,
    those without one first, and those with the same number by role and text.  The result
    has the number of missing turns (``gaps``), of ``blank``, ``duplicate`` and
    ``truncated`` messages (each counts for its first fault only) and of neighbouring roles
    in an ``illegal`` order, the ``cost`` and letters (``audit``) of the edits, and the
    ``repaired`` messages.  A missing text is blank; a missing or other role is never kept.
    Rows without ``conv_id`` belong to no conversation.  Like its result, a conversation
    is one row, so it has to fit in memory.
    """
    return (
        turns.where("conv_id is not null")
        .groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
        .agg(F.array_sort(F.collect_list(F.struct(F.col("turn").cast("bigint").alias("turn"), "role", "text"))).alias("turns"))
        .mapInArrow(
            _reports,
            "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
            "audit string, repaired array<struct<role string, text string>>",
        )
    )
