"""Conversation repair against an enumeration of all edits.  All turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from txwatch.llm import conversation_repair as repair


def _every_repair(turns, at=0, role="", spent=0, audit="", limit=0):
    """All (cost, edits) of turns given as (initial, fault) that cost at most ``limit``."""
    if spent > limit:
        return
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[role]
    if at == len(turns) and role in ("", "a"):
        yield spent, audit
    for new in allowed.replace("s", ""):
        yield from _every_repair(turns, at, new, spent + 3, audit + "I", limit)
    if at < len(turns):
        initial, fault = turns[at]
        yield from _every_repair(turns, at + 1, role, spent + 4, audit + "D", limit)
        if fault < 2:
            extra = 3 * fault
            if initial in allowed:
                yield from _every_repair(turns, at + 1, initial, spent + extra, audit + "K", limit)
            for new in allowed.replace("s", ""):
                yield from _every_repair(turns, at + 1, new, spent + 3 + extra, audit + "R", limit)


def test_cheapest_edits_match_an_enumeration():
    random.seed(1)
    for _ in range(400):
        turns = [(random.choice("suaaut"), random.choice([0, 0, 0, 1, 2, 3])) for _ in range(random.randrange(6))]
        codes = bytes(4 * repair.INITIALS.get(i, 0) + f for i, f in turns)
        assert repair.cheapest_edits(codes) == min(_every_repair(turns, limit=4 * len(turns)))


def test_long_conversations_take_linear_time():
    turns = bytes([4 * repair.USER, 4 * repair.ASSISTANT + 1, 4 * repair.ASSISTANT] * 50_000)
    cost, audit = repair.cheapest_edits(turns)
    assert cost > 0 and len(audit.replace("I", "")) == len(turns)


CONVERSATIONS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi?"), (0, "user", "Hi?"), (3, "assistant", " \n"), (4, "assistant", "Well")],
    3: [(None, "tool", "42."), (5, None, None)],
    None: [(1, "assistant", "é!  \n"), (2, "user", "Why?")],
}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, *t, "extra") for c, ts in CONVERSATIONS.items() for t in ts]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")


def test_reports_of_odd_conversations(spark, turns):
    wanted = spark.createDataFrame([(1,), (2,), (3,), (None,), (9,), (9,)], "conv_id long")
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, repair.repair_report(turns, wanted).collect()), key=str) == sorted([
        (1, 0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi?\nassistant:Hello.")),
        (2, 2, 1, 1, 1, 2, 11, "KDDK", digest("user:Hi?\nassistant:Well")),
        (3, 0, 1, 0, 0, 1, 8, "DD", digest("")),
        (None, 0, 0, 0, 0, 0, 6, "IKKI", digest("user:\nassistant:é!  \n\nuser:Why?\nassistant:")),
        (9, 0, 0, 0, 0, 0, 0, "", digest("")),
    ], key=str)
    assert repair.repair_report(turns.limit(0), wanted.limit(0)).count() == 0


def test_repaired_turns_come_in_order(turns):
    rows = repair.repaired_turns(turns, repair.repair_plans(turns)).filter("conv_id IS NULL").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, "user", ""), (2, "assistant", "é!  \n"), (3, "user", "Why?"), (4, "assistant", "")]
