"""Conversation repair against a plain search; all chat turns are made up for the tests."""

import heapq
import random
import re
import time

from tally.llm import conversation_repair as cr

FAULTS = ["", "", "", "blank", "duplicate", "truncated"]


def plain_repair(messages):
    """Cheapest, then alphabetically first edits, by trying all in that order."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, place, roles = heapq.heappop(queue)
        if place == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = (place, roles[-1:], len(roles) == 0)
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", place, roles + role))
        if place < len(messages):
            initial, fault = messages[place]
            heapq.heappush(queue, (cost + 4, audit + "D", place + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", place + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(queue, (cost + 3 + extra, audit + "R", place + 1, roles + role))


def test_cheapest_edits_match_plain_search():
    rng = random.Random(8)
    for _ in range(1500):
        messages = [(rng.choice(["s", "u", "u", "a", "a", "t", ""]), rng.choice(FAULTS)) for _ in range(rng.randint(0, 9))]
        cost, edits = cr.cheapest_repair(tuple(messages))
        assert (cost, "".join(edit for edit, _ in edits)) == plain_repair(messages), messages


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(9)
    messages = [(rng.choice("ua"), rng.choice(FAULTS)) for _ in range(40_000)]
    began = time.process_time()
    cost, edits = cr.cheapest_repair(tuple(messages))
    assert time.process_time() - began < 30
    costs = {"I": 3, "D": 4, "R": 3, "K": 0}
    kept = iter(messages)
    total = sum(costs[e] + (e != "I" and next(kept)[1] == "truncated" and e != "D") * 3 for e, _ in edits)
    assert cost == total and next(kept, None) is None


def test_reports_and_repaired_messages(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Cut off here "),
        (2, None, "user", None), (2, None, None, "Who?"), (3, 5, "assistant", " Yes! \n"), (3, 2, "user", "Well.\x0b"),
        (4, 0, "", "No role."), (None, 0, "user", "Lost."), (5, 0, "system", "Only this."),
    ]
    frame = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id int, turn int, role string, text string, audit string")
    found = {r.conv_id: (*r[1:8], [tuple(m) for m in r.repaired]) for r in cr.repair_conversations(frame.repartition(3)).collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 7, "KKDK", [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Cut off here ")]),
        2: (0, 1, 0, 0, 1, 8, "DD", []),
        3: (2, 0, 0, 0, 0, 0, "KK", [("user", "Well.\x0b"), ("assistant", " Yes! \n")]),
        4: (0, 0, 0, 0, 0, 4, "D", []),
        5: (0, 0, 0, 0, 0, 4, "D", []),
    }
    assert cr.repair_conversations(frame.limit(0)).count() == 0
