"""Repair of the structure of damaged conversations.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn.  The cheapest edits that lead there are found
by depth-first branch and bound: a stack holds the edits still to try, a bound
on the cost of the remaining turns cuts off what can't beat the best repair so
far, and a table for each place in a conversation drops dearer ways to it.

Turns are ordered and examined by Spark.  The search sees two characters for
each turn, so even a very long conversation is small there, and the edits meet
the texts by the turns' places in the sorted table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlens.llm.text import SPACES
from watchlens.session import store

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# A turn is the initial of its role and its fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = ".", "_", "=", "~"
LEGAL = {"su", "ua", "au"}
# What may stand next after nothing, a system, a user's and an assistant's turn, and where that leads.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (True, False, False, True)
# A repair that stops too early is completed by two more turns at most.
SLACK = 2 * COSTS[INSERT]


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits (letter, cost, next state) of one turn, in ASCII order."""
    initial, fault = turn
    yield DELETE, COSTS[DELETE], state
    if fault in (BLANK, DUPLICATE):
        return
    more = TRUNCATED_COST if fault == TRUNCATED else 0
    if initial in NEXT[state]:
        yield KEEP, COSTS[KEEP] + more, NEXT[state][initial]
    yield REROLE, COSTS[REROLE] + more, _spoken(state)


def _spoken(state: int) -> int:
    """The state after the only user's or assistant's turn that may follow."""
    return 3 if state == 2 else 2


def _bounds(turns: list[str]) -> list[list[int]]:
    """Least costs from each turn and state on, if the conversation might stop anywhere."""
    bounds = [[0] * 4]
    for turn in reversed(turns):
        here = [min(cost + bounds[-1][to] for _, cost, to in _edits(turn, state)) for state in range(4)]
        for _ in range(2):
            here = [min(here[state], COSTS[INSERT] + here[_spoken(state)]) for state in range(4)]
        bounds.append(here)
    return bounds[::-1]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; of equal ones the least in ASCII order.

    ``codes`` has two characters for each turn.  Edits are tried in ASCII
    order, so whatever comes later to the same place has to be cheaper.
    """
    turns = [codes[i:i + 2] for i in range(0, len(codes), 2)]
    bounds = _bounds(turns)
    limit, best = bounds[0][0] + SLACK, None
    reached = [[limit + 1] * 4 for _ in bounds]
    path: list[str] = []
    stack = [(0, 0, 0, 0, "")]  # turn, state, cost, edits before, letter
    while stack:
        i, state, cost, before, letter = stack.pop()
        if cost + bounds[i][state] > limit or cost >= reached[i][state]:
            continue
        reached[i][state] = cost
        path[before:] = letter
        if i == len(turns) and COMPLETE[state]:
            best, limit = (cost, "".join(path)), cost - 1
            continue
        edits = list(_edits(turns[i], state)) if i < len(turns) else []
        following = [(i + 1, to, cost + more, len(path), x) for x, more, to in edits]
        following.append((i, _spoken(state), cost + COSTS[INSERT], len(path), INSERT))
        stack.extend(sorted(following, key=lambda step: step[4], reverse=True))
    return best


class Repair(NamedTuple):
    """``conversations``: one row for each, with its faults, cost and edits; ``turns``: the repaired turns."""

    conversations: DataFrame
    turns: DataFrame


def _fault(text: Column) -> Column:
    spoken = F.btrim(text, F.lit(SPACES))
    return F.when(spoken == "", BLANK).when(F.right(spoken, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def _examined(turns: DataFrame) -> DataFrame:
    """The turns in order, with ``place`` (their number in the sorted table) and ``code``.

    Places of one conversation follow each other within a stored part.  A long
    conversation is spread over several parts.
    """
    said = F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")))
    filled = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    order = ["conv_id", "turn", "role"]
    placed = store(
        filled.withColumn("said", said).repartitionByRange(*order).sortWithinPartitions(*order, "text")
        .withColumn("place", F.monotonically_increasing_id()),
        "sorted-turns",
    )
    first = placed.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = _fault(F.col("text"))
    repeated = F.col("first").isNull() & (fault != BLANK)
    initial = F.rpad(F.left("role", F.lit(1)), 1, " ")
    return placed.join(first, "place", "left").withColumn("code", F.concat(initial, F.when(repeated, DUPLICATE).otherwise(fault)))


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, parts in zip(*(c.to_pylist() for c in batch.columns)):
            codes = "".join(p["codes"] for p in parts)
            initials, faults = codes[::2], codes[1::2]
            counts = [faults.count(x) for x in (BLANK, DUPLICATE, TRUNCATED)]
            illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
            rows.append((conv, *counts, illegal, *cheapest_edits(codes), parts))
        types = [pa.int64()] * 6 + [pa.string(), batch.schema.types[1]]
        names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "parts"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn of a repaired conversation: its place, unless inserted, and its role, if new."""
    for batch in batches:
        for conv, audit, parts in zip(*(c.to_pylist() for c in batch.columns)):
            edits = np.frombuffer(audit.encode(), np.uint8)
            places = np.full(len(edits), -1)
            places[edits != ord(INSERT)] = np.concatenate([np.arange(len(p["codes"]) // 2) + p["first"] for p in parts])
            left = edits != ord(DELETE)
            edits, places = edits[left], places[left]
            if not len(edits):
                continue
            initials = "".join(p["codes"][::2] for p in parts)
            system = edits[0] == ord(KEEP) and initials[int(np.argmax(np.frombuffer(audit.encode(), np.uint8) != ord(DELETE)))] == "s"
            spoken = np.where((np.arange(len(edits)) - system) % 2, "assistant", "user")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([conv] * len(edits), pa.int64()), pa.array(np.arange(len(edits))),
                    pa.array(places, mask=places < 0), pa.array(spoken, pa.string(), mask=edits == ord(KEEP)),
                ],
                ["conv_id", "step", "place", "new_role"],
            )


def repair_conversations(turns: DataFrame) -> Repair:
    """Find each conversation's faults and repair it with the cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken
    by number, null first, and equal ones by role and text.  A null role or
    text counts as one space; rows without ``conv_id`` form one conversation.

    A turn is blank, or a duplicate (its role and text came before), or
    truncated (it does not end in ``.``, ``!`` or ``?``).  Blank and duplicate
    turns are deleted.  Others may be kept (K, cost 0), given to the user or
    assistant (R, 2) or deleted (D, 3), and empty turns of either inserted (I,
    2); a truncated turn that stays adds 1.

    ``conversations``: ``conv_id``, ``gaps`` (numbers missing between the least
    and greatest turn), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``,
    the edits' letters.  ``turns``: ``conv_id``, ``step`` from 0, ``role`` and
    ``text``.
    """
    placed = _examined(turns)
    part = F.shiftright("place", 33)
    parts = placed.groupBy("conv_id", part.alias("part")).agg(
        F.min("place").alias("first"), F.array_sort(F.collect_list(F.struct("place", "code"))).alias("codes")
    ).select("conv_id", F.struct("first", F.array_join("codes.code", "").alias("codes")).alias("part"))
    solved = store(
        parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts")).mapInArrow(
            _solved,
            "conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
            "parts array<struct<first: bigint, codes: string>>",
        ),
        "repairs",
    )
    numbers = turns.select(F.col("conv_id").alias("_conv"), "turn").distinct().groupBy("_conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps")
    )
    conversations = solved.join(numbers, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    steps = solved.select("conv_id", "audit", "parts").mapInArrow(_steps, "conv_id bigint, step bigint, place bigint, new_role string")
    # Both sides grow with the input, and Spark takes the steps for smaller than they are.
    texts = placed.select("place", "role", "text").hint("shuffle_merge")
    stayed = steps.where(F.col("place").isNotNull()).join(texts, "place").select(
        "conv_id", "step", F.coalesce("new_role", "role").alias("role"), "text"
    )
    inserted = steps.where(F.col("place").isNull()).select("conv_id", "step", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return Repair(conversations, stayed.unionByName(inserted))
