"""The tree of beginnings that conversations share.

Every distinct sequence of first turns is a node; conversations that start
with it are its members.  A digest of each beginning is counted in a count-min
table, which never counts too few.  A beginning counted once therefore belongs
to one conversation alone, and so does everything after it: those nodes are
finished where they are found.  Only beginnings that may be shared are
shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlens.session import store

# The digest of no turns at all.
ROOT = bytes(16)
# Counters in each row of the table: four for each beginning, up to a bound.
# Beyond the bound more beginnings are grouped than need be, with equal results.
MAX_WIDTH = 1 << 25
DEPTH = 2
# Counters sent and added up together.
BLOCK = 1 << 16
_LINKS = "conv_id bigint, depth int, parent binary, node binary, tokens bigint, last boolean"


class PrefixTree(NamedTuple):
    """``nodes``, and ``ends``: the node at which each member of a shared beginning ends."""

    nodes: DataFrame
    ends: DataFrame


def _links(turns: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns, with digests of the beginnings."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, []  # the last row of a conversation is known when the next one starts
        for batch in batches:
            for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or held[0] != conv:
                    if held:
                        done.append((*held, True))
                    held = (conv, 0, None, ROOT, 0)
                if position is None:
                    continue
                role, text = (role or "").encode(), (text or "").encode()
                own = hashlib.blake2b(held[3] + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest()
                done.append((*held, False))
                held = (conv, held[1] + 1, held[3], own, len(text))
            if done:
                yield as_batch(done)
                done = []
        if held:
            yield as_batch([(*held, True)])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["conv_id", "depth", "parent", "node", "tokens", "last"])

    order = ["conv_id", "position", "role", "text"]
    known = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint"), *order[1:])
    return known.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(chain, _LINKS)


def _cells(digests: pa.Array, width: int) -> np.ndarray:
    """The counter of each digest in every row of the table."""
    words = np.frombuffer(b"".join(digests.to_pylist()), "<u4").reshape(-1, 4)
    return np.stack([words[:, row].astype(np.int64) % width + row * width for row in range(DEPTH)])


def _count(links: DataFrame, width: int) -> np.ndarray:
    """Counters of all beginnings with at least one turn: 0, 1 or 2 for more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(DEPTH * width, np.uint8)
        for batch in batches:
            for cells in _cells(batch.column(0), width):
                own, times = np.unique(cells, return_counts=True)
                table[own] = np.minimum(table[own] + np.minimum(times, 2), 2)
        used = np.flatnonzero(table.reshape(-1, BLOCK).any(axis=1))
        for block in used.tolist():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([table[block * BLOCK:(block + 1) * BLOCK].tobytes()])], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.frombuffer(counts, np.uint8)
                total[block] = np.minimum(total[block] + own, 2) if block in total else own
        for block, counts in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([counts.tobytes()])], ["block", "counts"])

    schema = "block bigint, counts binary"
    table = np.zeros(DEPTH * width, np.uint8)
    counted = links.where("depth > 0").select("node").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    for block, counts in counted.toLocalIterator():
        table[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(counts, np.uint8)
    return table


def _screened(links: DataFrame, counts: np.ndarray) -> DataFrame:
    """``links`` with ``alone``: the beginning, or the one before it, was counted once."""
    width = len(counts) // DEPTH

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone = np.zeros(len(batch), bool)
            for name, least in (("node", 1), ("parent", 2)):
                deep = np.flatnonzero(batch.column("depth").to_numpy() >= least)
                if len(deep):
                    alone[deep] |= counts[_cells(batch.column(name).take(pa.array(deep)), width)].min(axis=0) == 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone)], [*batch.schema.names, "alone"])

    return links.mapInArrow(screen, f"{_LINKS}, alone boolean")


def prefix_tree(turns: DataFrame, max_width: int = MAX_WIDTH) -> PrefixTree:
    """The tree of beginnings of all conversations.

    ``turns`` has ``conv_id``, ``position``, ``role`` and ``text``.  A null role
    or text is empty, equal positions are taken by role and text, and a row
    without ``position`` stands for a conversation, not for a turn.  Rows
    without ``conv_id`` are left out.

    ``nodes``: ``node`` (its digest), ``conv_id`` (its smallest member),
    ``depth`` (turns), ``parent_conv_id``, ``n_convs`` (members), ``n_ends``
    (members with no further turn), ``n_children``, ``n_leaves`` (nodes below
    or at it without children) and ``saved_tokens``: the bytes of text that
    need no second pass if each node below or at it is read once for all its
    members.  ``ends``: ``node`` and ``conv_id`` of members that end at nodes
    with more than one member.
    """
    links = store(_links(turns), "beginnings")
    n, root = links.agg(F.count_if(F.col("depth") > 0), F.min("conv_id")).first()
    width = min(max(BLOCK, 1 << (4 * n).bit_length()), max_width)
    screened = store(_screened(links, _count(links, width)), "screened-beginnings")
    shared, alone = screened.where(~F.col("alone")), screened.where("alone")

    # The smallest member of a node carries what is known of the node itself.
    first = shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n"), F.count_if("last").alias("n_last")
    ).select("conv_id", "depth", "n", "n_last")
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    named, next_named = F.col("n").isNotNull(), F.lag(F.col("n").isNotNull()).over(onward)
    # Turns after a conversation's last shared row are its own.
    new_child = F.when(F.col("last"), False).when(F.lag("depth").over(onward) == F.col("depth") + 1, next_named).otherwise(True)
    ends_above = F.col("last") & ~F.coalesce(named & (F.col("n") == F.col("n_last")), F.lit(False))
    carried = (
        shared.join(first, ["conv_id", "depth"], "left")
        .withColumn("child", new_child.cast("bigint"))
        .withColumn("leaf", 1 - F.sum(ends_above.cast("bigint")).over(onward))
        .withColumn("saved", F.sum(F.coalesce((F.col("n") - 1) * F.col("tokens"), F.lit(0))).over(onward))
    )
    nodes = store(
        carried.groupBy("node").agg(
            F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
            F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"), F.sum("child").alias("n_children"),
            F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        ),
        "shared-beginnings",
    )
    own = alone.select(
        "node", "parent", "conv_id", "depth", F.lit(1).cast("bigint").alias("n_convs"), F.col("last").cast("bigint").alias("n_ends"),
        (~F.col("last")).cast("bigint").alias("n_children"), F.lit(1).cast("bigint").alias("n_leaves"), F.lit(0).cast("bigint").alias("saved_tokens"),
    )
    # A parent that was not grouped has the same single member.
    parents = nodes.where("depth > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    everything = nodes.unionByName(own)
    deep = everything.where("depth > 1").join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("above", "conv_id"))
    top = everything.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(root).cast("bigint")))
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]
    several = nodes.where((F.col("n_convs") > 1) & (F.col("n_ends") > 0)).select("node")
    ends = shared.where("last").select("node", "conv_id").join(several, "node", "left_semi")
    return PrefixTree(top.select(columns).unionByName(deep.select(columns)), ends)
