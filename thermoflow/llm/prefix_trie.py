"""The prefix trie of a table of conversations: which beginnings are shared, by whom, and what sharing saves.

A node is a distinct sequence of first turns.  Each turn becomes a code of fixed
length, so a conversation is a short byte string, and strings in order put every
subtree in one stretch.  The conversations are range-partitioned and sorted by
these strings and cut into shards of a bounded number of turns.  Each shard gives
its codes dense numbers and builds a ternary search tree from them, medians first,
which keeps it balanced.  One traversal then adds up members, leaves and savings.

A node can only be in several shards if it is a common prefix of the conversations
on both sides of a cut.  Such boundary nodes come out in parts that add up: a
shard counts a node as new only if the shard before doesn't have it, and as a leaf
only if the shard after doesn't.  The parts are merged by a grouping.  A node where a
third of all conversations end is split like any other; the list of its members is
hashed as a sorted stream of text blocks.

Defined results: null roles and texts are empty ones, null codes are no turns.  Turns come by ``turn``, null
first; turns that tie are ordered by their codes and all stay.  Rows without a
conversation id are left out.  A table without conversations has no nodes.  A
conversation is one record: its codes, 20 bytes a turn, must fit in a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# A turn's code: the start of a SHA-256 of its role and text, then the number of its words.
DIGEST_BYTES, CODE_BYTES = 16, 20
SHARD_TURNS = 200_000
IDS_IN_BLOCK = 1000
NOTHING_HASHED = hashlib.sha256().hexdigest()

NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# Boundary nodes and their children also name paths; rows with ``ends`` hold a part of a boundary node's member list.
PARTS = f"{NODES}, path binary, parent_path binary, ends string"


def encode_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, codes``: each conversation's turns (conv_id, turn, role, text) in order, as hexadecimal codes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256)
    code = F.concat(F.upper(F.substring(digest, 1, 2 * DIGEST_BYTES)), F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0"))
    coded = turns.where("conv_id is not null").select("conv_id", F.struct("turn", code.alias("code")).alias("coded"))
    return coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("coded"))["code"].alias("codes"))


class TernaryTree:
    """Sequences of numbers as a ternary search tree in flat lists; node 0 is the root of the trie."""

    def __init__(self):
        self.turn, self.low, self.equal, self.high = [-1], [0], [0], [0]

    def insert(self, sequence: list[int]) -> int:
        """The node at which the sequence ends; nodes on the way are added where they lack."""
        turn, low, equal, high = self.turn, self.low, self.equal, self.high
        at = 0
        for wanted in sequence:
            links, parent = equal, at
            at = equal[at]
            while at and turn[at] != wanted:
                links, parent = (low if wanted < turn[at] else high), at
                at = links[at]
            if not at:
                at = links[parent] = len(turn)
                turn.append(wanted)
                low.append(0)
                equal.append(0)
                high.append(0)
        return at

    def traverse(self) -> tuple[list[int], list[int], list[int]]:
        """Nodes with every parent before its children, and each node's parent and depth."""
        parent, depth, order = [0] * len(self.turn), [0] * len(self.turn), [0]
        waiting = [(self.equal[0], 0)]
        while waiting:
            at, above = waiting.pop()
            if at:
                parent[at], depth[at] = above, depth[above] + 1
                order.append(at)
                waiting += ((self.low[at], above), (self.high[at], above), (self.equal[at], at))
        return order, parent, depth


def medians_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, each stretch's middle before the rest of it."""
    stretches = [(0, count)]
    while stretches:
        start, end = stretches.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            stretches += ((start, middle), (middle + 1, end))


def common_turns(one: bytes, other: bytes) -> int:
    """How many first turns two coded conversations share."""
    shorter = min(len(one), len(other)) // CODE_BYTES
    if one[: shorter * CODE_BYTES] == other[: shorter * CODE_BYTES]:
        return shorter
    a, b = (np.frombuffer(x, np.uint8, shorter * CODE_BYTES) for x in (one, other))
    return int(np.argmax(a != b)) // CODE_BYTES


def shard_nodes(keys: list[bytes], conv_ids: np.ndarray, before: int, after: int) -> pa.Table:
    """Nodes, and parts of boundary nodes, of one shard in order; it shares ``before`` and ``after`` first turns with its neighbours."""
    codes, numbers = np.unique(np.frombuffer(b"".join(keys), f"S{CODE_BYTES}"), return_inverse=True)
    words = np.ascontiguousarray(codes).view(np.uint8).reshape(-1, CODE_BYTES)[:, DIGEST_BYTES:].copy().view(">u4").ravel().tolist()
    starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
    offsets = np.concatenate([[0], np.cumsum([len(k) // CODE_BYTES for k in keys])]).tolist()
    numbers = numbers.tolist()
    sequence = lambda row: numbers[offsets[row] : offsets[row + 1]]

    tree, ends = TernaryTree(), {}
    for i in medians_first(len(starts)):
        ends[tree.insert(sequence(starts[i]))] = (starts[i], starts[i + 1] if i + 1 < len(starts) else len(keys))
    order, parent, depth = tree.traverse()

    def edge(row: int, turns: int) -> list[int]:
        """The nodes of a conversation's first turns, from the root on."""
        nodes = [tree.insert(sequence(row)[:turns])] if turns >= 0 else []
        for _ in range(turns):
            nodes.append(parent[nodes[-1]])
        return nodes[::-1]

    seen_before, goes_on = edge(0, before), edge(len(keys) - 1, after)
    is_new = [1] * len(order)
    for at in seen_before:
        is_new[at] = 0
    is_last = [True] * len(order)
    for at in goes_on:
        is_last[at] = False

    n_convs, n_children, n_leaves, saved = ([0] * len(order) for _ in range(4))
    least = [None] * len(order)
    has_child = [False] * len(order)
    for at, (start, end) in ends.items():
        n_convs[at], least[at] = end - start, int(conv_ids[start])
    for at in reversed(order):
        if not has_child[at] and is_last[at]:
            n_leaves[at] = 1
        if at:
            saved[at] += (n_convs[at] - is_new[at]) * words[tree.turn[at]]
            above = parent[at]
            has_child[above] = True
            n_convs[above] += n_convs[at]
            n_children[above] += is_new[at]
            n_leaves[above] += n_leaves[at]
            saved[above] += saved[at]
            if least[above] is None or least[at] < least[above]:
                least[above] = least[at]

    paths = {}
    for row, nodes in ((0, seen_before), (len(keys) - 1, goes_on)):
        path = hashlib.sha256()
        for n, at in enumerate(nodes):
            path.update(keys[row][(n - 1) * CODE_BYTES : n * CODE_BYTES] if n else b"")
            paths[at] = path.digest()
    listed = lambda start, end: ",".join(map(str, conv_ids[start:end].tolist()))
    hashed = {at: hashlib.sha256(listed(*rows).encode()).hexdigest() for at, rows in ends.items() if at not in paths}
    blocks = [
        (paths[at], int(conv_ids[i]), listed(i, min(end, i + IDS_IN_BLOCK)))
        for at, (start, end) in ends.items()
        if at in paths
        for i in range(start, end, IDS_IN_BLOCK)
    ]
    nothing = [None] * len(blocks)
    pick = lambda values: [values[at] for at in order]
    columns = [
        pick(least) + [first for _, first, _ in blocks],
        pick(depth) + nothing,
        [least[parent[at]] if at and parent[at] not in paths else None for at in order] + nothing,
        pick(n_convs) + nothing,
        pick(n_children) + nothing,
        pick(n_leaves) + nothing,
        pick(saved) + nothing,
        [hashed.get(at, NOTHING_HASHED) for at in order] + nothing,
        [paths.get(at) for at in order] + [path for path, _, _ in blocks],
        [paths.get(parent[at]) if at else None for at in order] + nothing,
        [None] * len(order) + [text for _, _, text in blocks],
    ]
    types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary(), pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in PARTS.split(", ")])


def cut_shards(batches: Iterable[pa.RecordBatch], turns: int) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    """Sorted batches (part, keys, conv_id) in stretches of about so many turns; a longer conversation has one of its own."""
    for batch in batches:
        keys, conv_ids = batch.column("keys").to_pylist(), batch.column("conv_id").to_numpy()
        start = room = 0
        for i, key in enumerate(keys):
            if i > start and len(key) > room:
                yield batch.column("part")[0].as_py(), keys[start:i], conv_ids[start:i]
                start = i
            room = (turns * CODE_BYTES if i == start else room) - len(key)
        if keys:
            yield batch.column("part")[0].as_py(), keys[start:], conv_ids[start:]


def hash_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``path, ends_sha256`` from text blocks (path, ends) in order: the hash of each path's blocks joined by commas."""
    path, running = None, None
    done = lambda: pa.record_batch({"path": pa.array([path], pa.binary()), "ends_sha256": pa.array([running.hexdigest()])})
    for batch in batches:
        for next_path, ends in zip(batch.column("path").to_pylist(), batch.column("ends").to_pylist()):
            if next_path == path:
                running.update(b",")
            else:
                if running:
                    yield done()
                path, running = next_path, hashlib.sha256()
            running.update(ends.encode())
    if running:
        yield done()


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The trie's nodes for conversations as ``encode_turns`` gives them.

    ``conv_id`` is a node's smallest member and ``n_convs`` their number,
    ``parent_conv_id`` its parent's smallest member; ``n_leaves`` counts childless
    nodes below or at it.  ``saved_tokens`` is what its subtree saves if each node's
    last text is kept once, in words.  ``ends_sha256`` is a hash of the ids of the
    conversations that end there.
    """
    keys = F.unhex(F.coalesce(F.array_join("codes", ""), F.lit(""))).alias("keys")
    ordered = conversations.select("conv_id", keys).repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    ordered = ordered.withColumn("part", F.spark_partition_id()).checkpoint()

    # One row for each partition, whatever the table's size; only two numbers of each go to the driver.
    common = F.arrow_udf(lambda a, b: pa.array([-1 if None in pair else common_turns(*pair) for pair in zip(a.to_pylist(), b.to_pylist())], pa.int64()), "long")
    parts = ordered.groupBy("part").agg(F.min("keys").alias("first"), F.max("keys").alias("last"))
    by_part = Window.orderBy("part")
    parts = parts.select("part", "first", "last", F.lag("last").over(by_part).alias("previous"), F.lead("first").over(by_part).alias("next"))
    shared = {r[0]: (r[1], r[2]) for r in parts.select("part", common("previous", "first"), common("last", "next")).collect()}

    def build(batches):
        waiting, before = None, -1
        for part, keys, conv_ids in cut_shards(batches, shard_turns):
            if waiting:
                after = common_turns(waiting[1][-1], keys[0])
                yield from shard_nodes(*waiting[1:], before, after).to_batches()
                before = after
            else:
                before = shared[part][0]
            waiting = (part, keys, conv_ids)
        if waiting:
            yield from shard_nodes(*waiting[1:], before, shared[waiting[0]][1]).to_batches()

    found = ordered.mapInArrow(build, PARTS).checkpoint()
    names = [f.split()[0] for f in NODES.split(", ")]
    lists = found.where("ends is not null").select("path", "conv_id", "ends")
    hashes = lists.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(hash_lists, "path binary, ends_sha256 string")
    sums = [F.sum(n).alias(n) for n in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = found.where("path is not null and ends is null").groupBy("path", "depth", "parent_path").agg(F.min("conv_id").alias("conv_id"), *sums)
    merged = merged.join(hashes, "path", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING_HASHED))).checkpoint()

    parents = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    below = found.where("path is null and parent_path is not null").drop("parent_conv_id").join(parents, "parent_path")
    boundary = merged.join(parents, "parent_path", "left")
    return found.where("path is null and parent_path is null").select(names).union(below.select(names)).union(boundary.select(names))
