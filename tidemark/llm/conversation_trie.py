"""Prefix tree of conversations: which openings they share, and what storing each opening once saves.

A conversation is the sequence of its turns, each known by 16 bytes of a hash
of its role and text, so texts are read once and never shuffled.  Conversations
with equal turns are one sequence with a count.  Sorted sequences are cut into
ranges, and one task builds the tree of one range: a ternary search tree over
the range's own dictionary of turns, filled from the median outwards to keep
it balanced, then walked from the last node to the first to sum up members,
leaves and savings without recursion.

Openings at a range's edges also occur in its neighbours.  Each range knows
the sequences right before and after it, so it counts only what begins in it,
and the figures of such openings are sums over ranges.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import written

# Conversations whose ids fall into one range of this length are listed together before they are hashed.
_ID_RANGE = 4096
_TURN = 16
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_SEQUENCE = "shard int, sequence binary, words array<int>, n long, first long, ends string"
_NODE = (
    "path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _sequences(turns: DataFrame) -> DataFrame:
    """(sequence, words, id_range, n, first, ids): conversations with equal turns, listed by ranges of their ids."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), F.lit(2 * _TURN))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.when(F.col("role").isNotNull() | F.col("text").isNotNull(), F.struct("turn", hashed.alias("hash"), words.alias("words")))
    whole = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", F.unhex(F.array_join("turns.hash", "")).alias("sequence"), F.col("turns.words").alias("words"))
    ids = F.sort_array(F.collect_list("conv_id"))
    return whole.groupBy("sequence", "words", F.floor(F.col("conv_id") / _ID_RANGE).alias("id_range")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_join(ids.cast("array<string>"), ",").alias("ids"))


def _with_ends(batches):
    """One row per sequence from its sorted lists of ids, hashed as they pass."""
    schema = pa.schema([("shard", pa.int32()), ("sequence", pa.binary()), ("words", pa.list_(pa.int32())), ("n", pa.int64()), ("first", pa.int64()), ("ends", pa.string())])
    current, digest, done = None, None, []
    for batch in batches:
        for row in batch.to_pylist():
            if current is not None and row["sequence"] == current["sequence"]:
                digest.update(b"," + row["ids"].encode())
                current["n"] += row["n"]
                continue
            if current is not None:
                done.append(current | {"ends": digest.hexdigest()})
            current, digest = row, hashlib.sha256(row["ids"].encode())
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if current is not None:
        yield pa.RecordBatch.from_pylist([current | {"ends": digest.hexdigest()}], schema)


class Tree:
    """Ternary search tree: ``low`` and ``high`` lead to other turns at the same place, ``below`` to the next turn."""

    def __init__(self):
        self.code, self.low, self.high, self.below, self.parent = [-1], [-1], [-1], [-1], [-1]

    def _new(self, code: int, parent: int) -> int:
        for values, value in ((self.code, code), (self.low, -1), (self.high, -1), (self.below, -1), (self.parent, parent)):
            values.append(value)
        return len(self.code) - 1

    def step(self, node: int, code: int, grow: bool = False) -> int:
        """The node of ``code`` under ``node``; without ``grow``, -1 if there is none."""
        links, at = self.below, node
        while links[at] >= 0:
            at = links[at]
            if self.code[at] == code:
                return at
            links = self.low if code < self.code[at] else self.high
        if not grow:
            return -1
        links[at] = self._new(code, node)
        return links[at]


def _from_the_median(count: int):
    """The places 0 to ``count - 1``: the middle one, then the middle of each half, and so on."""
    parts = [(0, count)]
    for low, high in parts:
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(low, middle), (middle + 1, high)]


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one range; those that neighbours may share carry the hash of their path."""
    shard = shard.sort_by("sequence")
    sequences, counts = shard.column("sequence").to_pylist(), shard.column("n").to_pylist()
    words, first, ends = (shard.column(name).to_pylist() for name in ("words", "first", "ends"))
    _, codes = np.unique(np.frombuffer(b"".join(sequences), f"S{_TURN}"), return_inverse=True)
    codes = codes.tolist()
    begin = np.concatenate(([0], np.cumsum([len(s) // _TURN for s in sequences]))).tolist()
    own = [i for i, n in enumerate(counts) if n]

    tree = Tree()
    last = {}
    spoken = [0]
    for i in (own[place] for place in _from_the_median(len(own))):
        node = 0
        for place in range(begin[i], begin[i + 1]):
            node = tree.step(node, codes[place], grow=True)
            if node == len(spoken):
                spoken.append(words[i][place - begin[i]])
        last[node] = i

    size = len(spoken)
    path, began, goes_on = [None] * size, [False] * size, [False] * size
    for i in (i for i, n in enumerate(counts) if not n):
        before = i < own[0]
        node, running = 0, hashlib.sha256()
        path[0] = running.digest()
        for place in range(begin[i], begin[i + 1]):
            below = tree.step(node, codes[place])
            if below < 0:
                goes_on[node] = not before
                break
            node = below
            running.update(sequences[i][(place - begin[i]) * _TURN :][:_TURN])
            path[node] = running.digest()
            began[node] |= before

    members, smallest = [0] * size, [None] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    depth = [0] * size
    for node, i in last.items():
        members[node], smallest[node] = counts[i], first[i]
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1
    for node in range(size - 1, -1, -1):
        if tree.below[node] < 0 and not goes_on[node]:
            leaves[node] = 1
        saved[node] += (members[node] - (not began[node])) * spoken[node]
        up = tree.parent[node]
        if up >= 0:
            members[up] += members[node]
            smallest[up] = smallest[node] if smallest[up] is None else min(smallest[up], smallest[node])
            children[up] += not began[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    above = tree.parent
    return pa.table({
        "path": pa.array(path, pa.binary()),
        "parent_path": pa.array([path[up] if up >= 0 else None for up in above], pa.binary()),
        "conv_id": pa.array(smallest, pa.int64()),
        "depth": pa.array(depth, pa.int64()),
        "parent_conv_id": pa.array([smallest[up] if up >= 0 and path[up] is None else None for up in above], pa.int64()),
        "n_convs": pa.array(members, pa.int64()),
        "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(leaves, pa.int64()),
        "saved_tokens": pa.array(saved, pa.int64()),
        "ends_sha256": pa.array([ends[last[node]] if node in last else None for node in range(size)], pa.string()),
    })


def conversation_trie(turns: DataFrame, shard_turns: int = 200_000) -> DataFrame:
    """One row per different opening of the conversations in ``turns`` (conv_id, turn, role, text).

    An opening is the first ``depth`` turns of a conversation, none for the
    root.  ``conv_id`` is its smallest member, ``parent_conv_id`` that of the
    opening one turn shorter, ``saved_tokens`` the words that members repeat
    in it and all longer openings, and ``ends_sha256`` the hash of the ascending ids, joined by
    commas, of the conversations that end there.

    Turns are ordered by ``turn``, null first, and equal ones by a hash of
    their content.  A null role or text counts as empty; a row with neither
    names a conversation without adding a turn.  Rows without ``conv_id`` are
    left out, repeated rows are turns of their own, and other columns are not
    read.  Without any conversation there is no row.  A conversation's turns
    are held by one task at 20 bytes each, and ``shard_turns`` turns make a range.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    shards = turns.count() // shard_turns + 1
    listed = _sequences(turns).repartitionByRange(shards, "sequence").sortWithinPartitions("sequence", "id_range")
    listed = listed.select(F.spark_partition_id().alias("shard"), "sequence", "words", "n", "first", "ids")
    sequences = written(listed.mapInArrow(_with_ends, _SEQUENCE), "conversation-sequences")

    # One row per range, each with the sequences next to it.
    edges = sequences.groupBy("shard").agg(F.min("sequence").alias("low"), F.max("sequence").alias("high"))
    in_order = Window.orderBy("shard")
    edges = edges.withColumn("beside", F.array(F.lag("high").over(in_order), F.lead("low").over(in_order)))
    edges = edges.select("shard", F.explode("beside").alias("sequence"))
    edges = edges.where("sequence is not null").selectExpr(
        "shard", "sequence", "cast(null as array<int>) words", "0L n", "cast(null as long) first", "cast(null as string) ends")
    nodes = written(sequences.union(edges).groupBy("shard").applyInArrow(_shard_nodes, _NODE), "conversation-nodes")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("path is not null").groupBy("path").agg(
        F.max("parent_path").alias("parent_path"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.max("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    merged = nodes.where("path is null").union(shared.select(nodes.columns))
    parents = shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("shared_parent"))
    under_shared = merged.where("parent_path is not null").join(parents, "parent_path").withColumn("parent_conv_id", F.col("shared_parent"))
    result = merged.where("parent_path is null").drop("path", "parent_path").unionByName(under_shared.drop("path", "parent_path", "shared_parent"))
    return result.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
