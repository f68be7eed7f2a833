"""The prefix trie of a set of conversations: which openings they share, and what sharing saves.

A conversation is a path of turns; equal openings are one node. For each node:

    conv_id, depth    its smallest member, and its number of turns (the root has none)
    parent_conv_id    the smallest member of its parent
    n_convs           members: conversations that begin with the node's turns
    n_children, n_leaves    children, and childless nodes in its subtree (itself included)
    saved_tokens      over its subtree, each node's (members - 1) times its last turn's cost
    ends_sha256       digest of the ids of members that end here, ascending, comma-joined

Turns become 128-bit ids, so texts are read once and never shuffled. Conversations
are dealt by ranges of their paths, in shards of a bounded number of turns. Each
shard sorts its padded id matrices, marks where a column or one before it changes,
and sums every depth's nodes, deepest first. Only nodes on a shard's first or last
path can reach into its neighbours. These few are added up afterwards, less what
both sides counted. A large group of equal conversations spreads over shards.

Conversations without turns belong to the root. Equal turn numbers are put in order
by their ids. The turn ids (not texts) of one conversation are held by one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemask.llm.storage import saved

#: Turns sorted by one task.
SHARD_TURNS = 1 << 20
#: Turns in one padded matrix; longer conversations go on in the next one.
PANEL = 8
#: Conversation ids in one piece of a list that is digested across shards.
PIECE_IDS = 1 << 16

NO_TURN = np.iinfo(np.int64).min
NO_ENDS = hashlib.sha256().hexdigest()
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
RESULT = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
NODES = ("shard int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "cost long, ends_sha256 string, key binary, parent_key binary, on_first boolean, on_last boolean, piece int, ids string")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, a null turn first, as ids and costs in UTF-8 bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    a = F.greatest(F.xxhash64(role, text), F.lit(int(NO_TURN) + 1))  # padding sorts before every turn
    turn = F.struct("turn", a.alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), F.octet_length(text).cast("long").alias("cost"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["cost"].alias("cost"))).alias("turns"))


Panel = Callable[[int, np.ndarray], list[np.ndarray]]


def path_order(conv_ids: np.ndarray, length: np.ndarray, panel: Panel) -> np.ndarray:
    """Conversations in order of their turns, shorter ones first, equal ones by id."""
    n = len(conv_ids)
    place = np.argsort(np.argsort(conv_ids, kind="stable"), kind="stable")
    for first in reversed(range(0, int(length.max()), PANEL)):
        # If this panel is equal, conversations that end with it come first, then the others as the later panels placed them.
        rows = np.flatnonzero(length > first)
        place[rows[np.lexsort([place[rows], *reversed(panel(first, rows))])]] = n + np.arange(len(rows))
    return np.argsort(place, kind="stable")


def shared_turns(order: np.ndarray, length: np.ndarray, panel: Panel) -> np.ndarray:
    """How many first turns each conversation shares with the one before it in ``order``."""
    same, rows, first = np.zeros(len(order), np.int64), np.arange(1, len(order)), 0
    while len(rows):
        changed = np.stack([x != y for x, y in zip(panel(first, order[rows]), panel(first, order[rows - 1]))])
        changed = np.logical_or.accumulate(changed.reshape(PANEL, 2, len(rows)).any(1))
        same[rows] += (~changed).sum(0)
        first += PANEL
        rows = rows[~changed[-1] & (length[order[rows]] > first)]
    return np.minimum(same, length[order])


def opening_keys(turns: np.ndarray) -> list[bytes]:
    """A key for every opening of one conversation, the empty one first."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in turns:
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def batch_of(rows: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """A batch in the layout of NODES; columns not given are null."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [field.split() for field in NODES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kinds[kind]) if name in columns else pa.nulls(rows, kinds[kind]) for name, kind in fields],
                                      [name for name, _ in fields])


def shard_nodes(shard: int, conv_ids: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray, cost: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard, from the deepest level up. Those on its first or last
    path have a ``key``, and rows of their own with the ids that end there."""
    length, starts = np.diff(starts), starts[:-1]

    def panel(first: int, rows: np.ndarray) -> list[np.ndarray]:
        columns = []
        for turn in range(first, first + PANEL):
            inside = turn < length[rows]
            at = starts[rows[inside]] + turn
            for ids in (a, b):
                columns.append(np.full(len(rows), NO_TURN))
                columns[-1][inside] = ids[at]
        return columns

    order = path_order(conv_ids, length, panel)
    same = shared_turns(order, length, panel)
    conv_ids, starts, length = conv_ids[order], starts[order], length[order]
    names, last = list(map(str, conv_ids.tolist())), len(length) - 1
    keys = [opening_keys(np.stack([a, b], 1)[starts[row] : starts[row] + length[row]]) for row in (0, last)]
    longest_first, at_least = np.argsort(-length, kind="stable"), np.cumsum(np.bincount(length)[::-1])[::-1]

    def finished(depth: int, nodes: dict[str, np.ndarray], parents: np.ndarray, parent_edge: np.ndarray) -> Iterator[pa.RecordBatch]:
        key = lambda edge, depth: [keys[e][depth] if e >= 0 else None for e in edge.tolist()]
        spans = [(h, h + n) for h, n in zip(nodes["head"].tolist(), nodes["n_ends"].tolist())]
        digests = [None if e >= 0 else hashlib.sha256(",".join(names[i:j]).encode()).hexdigest() if i < j else NO_ENDS
                   for (i, j), e in zip(spans, nodes["edge"].tolist())]
        yield batch_of(len(spans), shard=np.full(len(spans), shard), depth=np.full(len(spans), depth), parent_conv_id=parents,
                       key=key(nodes["edge"], depth), parent_key=key(parent_edge, depth - 1), ends_sha256=digests,
                       **{name: nodes[name] for name in ("conv_id", *SUMS, "cost", "on_first", "on_last")})
        for node in np.flatnonzero(nodes["edge"] >= 0).tolist():
            for i in range(*spans[node], PIECE_IDS):
                yield batch_of(1, shard=[shard], key=key(nodes["edge"][node : node + 1], depth), piece=[i // PIECE_IDS],
                               ids=[",".join(names[i : min(i + PIECE_IDS, spans[node][1])])])

    below = None
    for depth in range(int(length.max()), -1, -1):
        rows = np.sort(longest_first[: at_least[depth]])
        begin = np.flatnonzero(same[rows] < depth) if depth else np.zeros(1, np.int64)
        head, n = rows[begin], np.diff(np.append(begin, len(rows)))
        nodes = {"head": head, "conv_id": np.minimum.reduceat(conv_ids[rows], begin), "n_convs": n,
                 "n_ends": np.add.reduceat((length[rows] == depth).astype(np.int64), begin),
                 "cost": cost[starts[head] + depth - 1] if depth else np.zeros(1, np.int64),
                 "n_children": np.zeros(len(head), np.int64), "n_leaves": np.ones(len(head), np.int64),
                 "on_first": head == 0, "on_last": np.arange(len(head)) == (len(head) - 1 if rows[-1] == last else -1)}
        nodes["saved_tokens"] = (n - 1) * nodes["cost"]
        nodes["edge"] = np.where(nodes["on_first"], 0, np.where(nodes["on_last"], 1, -1))
        if below:
            parent = np.searchsorted(head, below["head"], side="right") - 1
            begin = np.flatnonzero(np.diff(parent, prepend=-1))
            has = parent[begin]
            nodes["n_children"][has] = np.diff(np.append(begin, len(parent)))
            nodes["n_leaves"][has] = np.add.reduceat(below["n_leaves"], begin)
            nodes["saved_tokens"][has] += np.add.reduceat(below["saved_tokens"], begin)
            yield from finished(depth + 1, below, nodes["conv_id"][parent], nodes["edge"][parent])
        below = nodes
    yield from finished(0, below, pa.nulls(1, pa.int64()), np.array([-1]))


def sorted_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    turns = table["turns"].combine_chunks()
    starts = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))])
    flat = turns.flatten()
    yield from shard_nodes(TaskContext.get().partitionId(), table["conv_id"].to_numpy(), starts, *(flat.field(name).to_numpy() for name in ("a", "b", "cost")))


def recombined(nodes: DataFrame) -> DataFrame:
    """Each node that lies on an edge of a shard, once, with what its shards hold of it together.

    A node that goes on from one shard into the next was counted in both: as a child
    of its parent, with its last turn's cost, and perhaps as a leaf where it does not end.
    """
    edges = nodes.filter("key is not null and ids is null").select("shard", "key", "parent_key", "depth", "conv_id", *SUMS, "cost", "on_first", "on_last")
    spans = edges.groupBy("key").agg(F.min("shard").alias("from"), F.max("shard").alias("to"))
    up = Window.partitionBy("shard").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    again = F.col("on_first") & (F.col("shard") > F.col("from"))  # counted by an earlier shard too
    open_leaf = F.col("on_last") & (F.col("shard") < F.col("to")) & (F.col("n_children") == 0)
    twice = (edges.join(spans, "key")
             .withColumn("deeper_again", F.coalesce(F.max(F.when(again, F.col("depth"))).over(Window.partitionBy("shard")), F.lit(-1)))
             .withColumn("cost_again", F.sum(F.when(again, F.col("cost")).otherwise(0)).over(up))
             .withColumn("leaf_again", F.max(open_leaf.cast("long")).over(Window.partitionBy("shard"))))
    return twice.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - (F.col("on_first") & (F.col("depth") < F.col("deeper_again"))).cast("long")).alias("n_children"),
        F.sum(F.col("n_leaves") - F.when(F.col("on_last"), F.col("leaf_again")).otherwise(0)).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.when(F.col("on_first"), F.col("cost_again")).otherwise(0)).alias("saved_tokens"))


def digests(pieces: DataFrame) -> DataFrame:
    """(key, ends_sha256) of lists of ids in pieces, read one after another and never held as a whole."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])
        for batch in batches:
            for own, ids in zip(batch["key"], batch["ids"]):
                if own.as_py() != key:
                    if state:
                        yield done()
                    key, state = own.as_py(), hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.as_py().encode())
        if state:
            yield done()

    return (pieces.repartition("key").sortWithinPartitions("key", "shard", "piece").select("key", "ids")
            .mapInArrow(digest, "key binary, ends_sha256 string"))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """All nodes of the trie over ``sequences`` (see :func:`turn_sequences`); none if there are no conversations."""
    sequences = saved(sequences.select("conv_id", "turns"), "sequences")
    turns = sequences.agg(F.sum(F.size("turns"))).first()[0] or 0
    shards = max(int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(turns / SHARD_TURNS))
    # Equal conversations are dealt by id, so that a large group of them spreads too.
    nodes = saved(sequences.repartitionByRange(shards, "turns", "conv_id").mapInArrow(sorted_shard, NODES), "nodes")
    edges = saved(recombined(nodes), "edges")
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.filter("key is null")
    # By shard too: the root alone may have most nodes as children.
    by_shard = nodes.filter("key is not null and ids is null").select("shard", "key").join(edges, "key").select(
        "shard", F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (inner.filter("parent_key is null").select(RESULT)
            .union(inner.filter("parent_key is not null").drop("parent_conv_id").join(by_shard, ["shard", "parent_key"]).select(RESULT))
            .union(edges.join(parents, "parent_key", "left").join(digests(nodes.filter("ids is not null")), "key", "left")
                   .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).select(RESULT)))
