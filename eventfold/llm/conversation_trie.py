"""Build the prefix tree of conversations from their sorted order.

Conversations are sorted by their turns, so those that begin alike stand side by side. The number of turns that two
neighbours share is an edge between them. Taken from the deepest edge up, union-find joins neighbours into ever larger
groups, and every join is a node of the tree where conversations part. Each task builds the trees of short runs of its
sorted range. Only nodes on the border of a run can go on in the next one: they carry a key, and Spark adds up
their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.conversations import MARK, gather_turns, turn_mark
from eventfold.operators.skew import salted_join
from eventfold.session import cut_lineage

#: Conversations with the same turns are gathered by ranges of 2**10 ids, so that no task collects a large group.
ID_RANGE_BITS = 10

PARTS = pa.schema([
    ("key", pa.string()), ("parent_key", pa.string()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
PARTS_DDL = ("key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, "
             "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


@dataclass
class Sequence:
    """One distinct sequence of turns, and the conversations that consist of it."""

    path: str
    chars: list[int]
    least: int
    count: int = 0
    digest: object = field(default_factory=hashlib.sha256)

    def add(self, count: int, ids: str) -> None:
        self.digest.update((("," if self.count else "") + ids).encode())
        self.count += count


@dataclass
class Node:
    """The top of a group of neighbours: sequences ``first`` to ``last`` share its ``depth`` turns."""

    first: int
    last: int
    depth: int
    least: int
    count: int
    leaves: int
    ends: str | None = None
    children: int = 0
    saved: int = 0
    rows: list[int] = field(default_factory=list)


def shared_turns(a: str, b: str) -> int:
    """With how many equal turns two paths begin."""
    low, high = 0, min(len(a), len(b)) // MARK
    while low < high:
        middle = (low + high + 1) // 2 if low else 1
        if a[:middle * MARK] == b[:middle * MARK]:
            low = middle
        else:
            high = middle - 1
    return low


class Forest:
    """The tree of one run of sorted sequences.

    ``before`` and ``after`` tell how many turns the first and last sequence share with their neighbours outside the
    run, -1 if there are none. Nodes down to those depths are only parts of their whole.
    """

    def __init__(self, run: list[Sequence], before: int, after: int):
        self.run, self.before, self.after = run, before, after
        self.columns: dict[str, list] = {name: [] for name in PARTS.names}
        edges = [shared_turns(a.path, b.path) for a, b in zip(run, run[1:])]
        group = list(range(len(run)))
        tops = [Node(i, i, len(s.chars), s.least, s.count, int(shared < len(s.chars)), s.digest.hexdigest())
                for i, (s, shared) in enumerate(zip(run, [*edges, after]))]

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        for edge in sorted(range(len(edges)), key=lambda e: -edges[e]):
            left, right = find(edge), find(edge + 1)
            tops[left] = self._join(tops[left], tops[right], edges[edge])
            group[right] = left
        self._climb(tops[0], -1)

    def _join(self, left: Node, right: Node, depth: int) -> Node:
        """The node where two groups part. The left one may already be that node."""
        if left.depth > depth:
            below, left = left, Node(left.first, left.last, depth, left.least, 0, 0)
            self._hang(left, below)
        self._hang(left, right)
        return left

    def _hang(self, node: Node, below: Node) -> None:
        top = self._climb(below, node.depth)
        node.last = max(node.last, top.last)
        node.least = min(node.least, top.least)
        node.count += top.count
        node.leaves += top.leaves
        node.children += top.children
        node.saved += top.saved
        node.rows += top.rows

    def _climb(self, node: Node, depth: int) -> Node:
        """Write ``node`` and the nodes with one child above it, up to those below ``depth``; what they add to a parent."""
        chars = self.run[node.first].chars
        for at in range(node.depth, depth, -1):
            seen_before = node.first == 0 and at <= self.before
            if at:
                node.saved += (node.count - (not seen_before)) * chars[at - 1]
            row = self._write(node, at, seen_before or (node.last == len(self.run) - 1 and at <= self.after))
            node.children, node.ends, node.rows = int(not seen_before), None, [row]
        return node

    def _write(self, node: Node, depth: int, open_ended: bool) -> int:
        key = hashlib.sha256(self.run[node.first].path[:depth * MARK].encode()).hexdigest() if open_ended else None
        c = self.columns
        for row in node.rows:
            c["parent_key"][row] = key
            c["parent_conv_id"][row] = None if open_ended else node.least
        values = (key, None, node.least, depth, None, node.count, node.children, node.leaves, node.saved, node.ends)
        for column, value in zip(c.values(), values):
            column.append(value)
        return len(c["key"]) - 1


def _grow(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Turn sorted sequences into parts of the tree, one batch at a time. The last sequence waits for its neighbour."""
    run: list[Sequence] = []
    before = after = None
    for batch in batches:
        for task, path, least, count, ids, chars in zip(*(column.to_pylist() for column in batch.columns)):
            if before is None:
                before, after = borders[task]
            if not run or run[-1].path != path:
                run.append(Sequence(path, chars, least))
            run[-1].add(count, ids)
        if len(run) > 1:
            shared = shared_turns(run[-2].path, run[-1].path)
            yield pa.RecordBatch.from_pydict(Forest(run[:-1], before, shared).columns, schema=PARTS)
            run, before = run[-1:], shared
    if run:
        yield pa.RecordBatch.from_pydict(Forest(run, before, after).columns, schema=PARTS)


def _borders(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each sorted partition, how many turns its ends share with the partitions beside it: two numbers per task."""
    ends = paths.groupBy("task").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("task").collect()
    between = [-1, *(shared_turns(a["last"], b["first"]) for a, b in zip(ends, ends[1:])), -1]
    return {e["task"]: (between[i], between[i + 1]) for i, e in enumerate(ends)}


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                      role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Every distinct beginning of a conversation, with what stands below it.

    A node of depth d is a sequence of d turns, each a role and a text; its members are the conversations that begin
    with it. Returns per node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (that of the node one turn
    up; NULL for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes below it or itself),
    ``saved_tokens`` (characters that its subtree saves by holding each shared turn once) and ``ends_sha256``
    (digest of the ids of the members that end here, ascending and joined by commas, since the ids themselves can be a
    large share of all).

    NULL roles and texts count as empty. Turns without a number come first, and those with the same number are
    ordered by a fingerprint of their content. Repeated rows are turns of their own. Rows without an id are left
    out. ``ids`` may name conversations that have no turns: they are members of the root alone. Without any
    conversation there is no node. Ids must be whole numbers.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    gathered = gather_turns(turns, {"mark": turn_mark(role, text), "chars": F.length(text)}, ids, id_column, turn_column)
    paths = gathered.select(F.col(id_column).cast("long").alias("id"), F.array_join("turns.mark", "").alias("path"),
                            F.col("turns.chars").alias("chars"))
    same = paths.groupBy("path", F.shiftright("id", ID_RANGE_BITS).alias("part")).agg(
        F.sort_array(F.collect_list("id")).alias("ids"), F.first("chars").alias("chars"))
    ordered = cut_lineage(same.repartitionByRange("path").sortWithinPartitions("path", "part").select(
        F.spark_partition_id().alias("task"), "path", F.col("ids")[0].alias("least"), F.size("ids").alias("count"),
        F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"), "chars"))
    borders = _borders(ordered)
    parts = cut_lineage(ordered.mapInArrow(lambda batches: _grow(batches, borders), PARTS_DDL))
    merged = parts.where("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
    nodes = parts.where("key IS NULL").unionByName(merged)
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    below = salted_join(nodes.where("parent_key IS NOT NULL"), above, ["parent_key"]).withColumn("parent_conv_id", F.col("_above"))
    return nodes.where("parent_key IS NULL").unionByName(below.drop("_above")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
