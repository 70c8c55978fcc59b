"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import heapq
import itertools
import re

import numpy as np
import pytest

from watchlens.llm import repair

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def _cheapest(codes: str) -> tuple[int, str]:
    """Best-first over (cost, letters, roles so far, turns used), without bounds or tables."""
    turns = [codes[i:i + 2] for i in range(0, len(codes), 2)]
    best, found = None, [(0, "", "", 0)]
    while found:
        cost, audit, roles, i = heapq.heappop(found)
        if best and cost > best[0]:
            return best
        if i == len(turns) and SOUND.fullmatch(roles):
            best = min(best or (cost, audit), (cost, audit))
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(found, (cost + 2, audit + "I", roles + role, i))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(found, (cost + 3, audit + "D", roles, i + 1))
            if fault not in "_=":
                more = fault == "~"
                heapq.heappush(found, (cost + more, audit + "K", roles + initial, i + 1))
                for role in "ua":
                    heapq.heappush(found, (cost + 2 + more, audit + "R", roles + role, i + 1))
    return best


def test_search_finds_the_cheapest_and_least_edits():
    turns = [a + b for a in "sua " for b in "._=~"]
    short = ["".join(p) for n in range(3) for p in itertools.product(turns, repeat=n)]
    random = np.random.default_rng(2)
    longer = ["".join(random.choice(turns, int(n))) for n in random.integers(3, 8, 120)]
    for codes in short + longer:
        assert repair.cheapest_edits(codes) == _cheapest(codes), codes


def test_long_conversations_are_solved_in_proportion():
    cost, audit = repair.cheapest_edits("s.u.a~" * 3000)
    assert (len(audit.replace("I", "")), cost) == (9000, 3000 + 2999 * 3)


def _repaired(spark, rows):
    found = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    turns = {}
    for r in sorted(found.turns.collect(), key=lambda r: (r["conv_id"] is not None, r["conv_id"], r["step"])):
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    return {r["conv_id"]: tuple(r)[1:] for r in found.conversations.collect()}, turns


def test_faults_are_found_and_turns_repaired(spark):
    # Made-up turns, damaged on purpose.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 1, "user", "What is it?"), (2, 1, "user", "What is it?"), (2, 4, "assistant", "It is"), (2, 5, "user", " \t"),
        (3, None, "user", None), (4, None, None, "Who am I?"), (None, 3, "assistant", "No number here."),
    ]
    conversations, turns = _repaired(spark, rows)
    assert conversations == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 1, 7, "KDKD"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    assert turns == {
        1: [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")],
        2: [("user", "What is it?"), ("assistant", "It is")],
        None: [("user", ""), ("assistant", "No number here.")],
    }


def test_one_conversation_over_many_parts(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i % 900}.") for i in range(1000)]
    conversations, turns = _repaired(spark, rows)
    assert conversations[1] == (0, 0, 100, 0, 0, 300, "K" * 900 + "D" * 100)
    assert turns[1] == [(r[2], r[3]) for r in rows[:900]]


def test_no_turns(spark):
    assert _repaired(spark, []) == ({}, {})
