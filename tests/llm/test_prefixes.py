"""The tree of beginnings against one built turn by turn in plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from watchlens.llm import prefixes

SCHEMA = "conv_id long, position int, role string, text string"


def _expected(rows):
    """Node (as its turns) -> values, and the members that end at each node."""
    convs = {}
    for conv, position, role, text in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        if conv is not None:
            convs.setdefault(conv, []).extend([(role or "", text or "")] if position is not None else [])
    members = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = sum(len(convs[c]) == len(node) for c in own)
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), ends, len(children), len(leaves), saved))
    return sorted(out, key=str)


def _found(spark, rows, **options):
    tree = prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA), **options)
    return sorted((tuple(r)[1:] for r in tree.nodes.collect()), key=str), tree.ends.collect()


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations of few different turns, so that many share their beginnings."""
    random = np.random.default_rng(4)
    rows = []
    for conv in range(150):
        first = random.integers(0, 3, int(random.integers(0, 4))).tolist()
        own = random.integers(0, 50, int(random.integers(0, 4))).tolist()
        rows.append((conv, None, None, None))
        rows += [(conv, i, "ua"[i % 2], f"said {x} é") for i, x in enumerate(first + own)]
    return rows


@pytest.mark.parametrize("width", [prefixes.MAX_WIDTH, prefixes.BLOCK])
def test_tree_equals_the_one_built_turn_by_turn(spark, talks, width):
    assert _found(spark, talks, max_width=width)[0] == _expected(talks)


def test_a_full_count_table_changes_nothing(spark, talks, monkeypatch):
    # Eight counters for hundreds of beginnings prove almost nothing alone.
    monkeypatch.setattr(prefixes, "BLOCK", 8)
    assert _found(spark, talks, max_width=8)[0] == _expected(talks)


def test_missing_values_repeats_and_no_rows(spark):
    rows = [(1, 0, None, "a"), (1, 0, None, "a"), (2, 0, "", "a"), (2, 1, None, None), (None, 0, "user", "lost"), (3, 5, "x", "a" * 100_000), (4, None, None, None)]
    found, ends = _found(spark, rows)
    assert found == _expected(rows)
    assert [r["conv_id"] for r in ends] == [4]
    assert _found(spark, []) == ([], [])


def test_ends_name_the_members_of_shared_nodes(spark):
    rows = [(c, 0, "user", "same") for c in (3, 5, 9)] + [(7, 0, "user", "own")]
    nodes, ends = _found(spark, rows)
    assert sorted(r["conv_id"] for r in ends) == [3, 5, 9]
    assert len({r["node"] for r in ends}) == 1
