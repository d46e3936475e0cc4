"""The trie of conversation prefixes, with totals for every node."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens._workers import ship_package
from pagelens.llm.common import row_batches, row_type, stored, streamed_rows

_KEY = 16  # bytes of a path that stand for one turn
_WORD = r"[^\x20\x09-\x0D]+"
#: Conversations sampled for each splitter, and ids written together for a node that spans shards.
_SAMPLE, _IDS = 20, 4096
_NODE = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens"
_SHARD = row_type(_NODE + " words parent node", "ends")
_TOP = row_type(_NODE + " node")
_ENDS = row_type("node", "ends_sha256")


class Skeleton:
    """The trie of the splitter paths, whose nodes may have members in several shards.

    Nodes are numbered in preorder from the root, 0, so a subtree is a range of numbers.
    """

    def __init__(self, paths: Iterable[bytes]):
        self.child: dict[tuple[int, bytes], int] = {}
        self.parent, self.depth = [-1], [0]
        for path in sorted(set(paths)):
            node = 0
            for at in range(0, len(path), _KEY):
                edge = (node, path[at : at + _KEY])
                if edge not in self.child:
                    self.child[edge] = len(self.parent)
                    self.parent.append(node)
                    self.depth.append(self.depth[node] + 1)
                node = self.child[edge]

    def summed(self, values: np.ndarray) -> np.ndarray:
        """For every node, the sum of ``values`` over its subtree."""
        end = np.arange(1, len(self.parent) + 1)
        for node in range(len(self.parent) - 1, 0, -1):
            end[self.parent[node]] = max(end[self.parent[node]], end[node])
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[:-1]


class _Open:
    """A node on the path of the current conversation."""

    __slots__ = ("place", "words", "least", "members", "children", "leaves", "saved", "ends", "ids", "done")

    def __init__(self, place: int | None, words: int):
        self.place, self.words = place, words  # place: number in the skeleton
        self.least, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.ids, self.done = None, [], []

    def take(self, least: int, members: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.members += members


def shard_nodes(rows: Iterable[tuple[bytes, int, list[int]]], skeleton: Skeleton) -> Iterator[tuple]:
    """All nodes of one shard, from its conversations in order of path and id.

    A node off the skeleton has all its members here and comes back finished;
    its parent's id is still open only if the parent is a skeleton node. For
    skeleton nodes come partial totals, without what skeleton nodes below them
    add, and the ids of the conversations that end there.
    """
    stack, before = [_Open(0, 0)], b""

    def close() -> Iterator[tuple]:
        node, depth = stack.pop(), len(stack)
        if node.place is None:
            node.leaves = node.leaves or 1
            node.saved += (node.members - 1) * node.words
            ends = (node.ends or hashlib.sha256()).hexdigest()
            yield from ((*row[:2], node.least, *row[3:]) for row in node.done)
            done = (node.least, depth, None, node.members, node.children, node.leaves, node.saved, None, stack[-1].place, None, ends)
            if stack[-1].place is None:
                stack[-1].done.append(done)
            else:
                yield done
            stack[-1].children += 1
        else:
            yield from ends_of(node)
            yield node.least, depth, None, node.members, node.children, node.leaves, node.saved, node.words, None, node.place, None
        if stack:
            stack[-1].take(node.least, node.members)
            stack[-1].leaves += node.leaves
            stack[-1].saved += node.saved

    def ends_of(node: _Open) -> Iterator[tuple]:
        if node.ids:
            yield node.ids[0], None, None, None, None, None, None, None, None, node.place, ",".join(map(str, node.ids))
            node.ids = []

    for path, conv, words in rows:
        shared = len(before)
        if path != before:
            shared = next((i for i in range(0, min(len(path), len(before)), _KEY) if path[i : i + _KEY] != before[i : i + _KEY]), min(len(path), len(before)))
        while len(stack) > shared // _KEY + 1:
            yield from close()
        for at in range(shared, len(path), _KEY):
            above = stack[-1].place
            stack.append(_Open(None if above is None else skeleton.child.get((above, path[at : at + _KEY])), words[at // _KEY]))
        node, before = stack[-1], path
        node.take(conv, 1)
        if node.place is not None:
            node.ids.append(conv)
            if len(node.ids) == _IDS:
                yield from ends_of(node)
        elif node.ends is None:
            node.ends = hashlib.sha256(str(conv).encode())
        else:
            node.ends.update(f",{conv}".encode())
    if stack[0].members or len(stack) > 1:
        while stack:
            yield from close()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (16 bytes a turn, equal for equal turns) and ``words`` of each turn."""
    said, speaker = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    key = F.md5(F.concat(F.length(speaker).cast("string"), F.lit(":"), speaker, said))
    words = F.regexp_count(said, F.lit(_WORD)).cast("long")
    place = F.struct(F.col(turn).alias("turn"), speaker.alias("role"), F.left(said, F.lit(64)).alias("head"), key.alias("key"), words.alias("words"))
    rows = turns.select(F.col(conv).cast("long").alias("conv_id"), place.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv).cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return whole.select("conv_id", F.unhex(F.array_join("t.key", "")).alias("path"), F.col("t.words").alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every distinct beginning of a conversation, with its members and what sharing it saves.

    A node of depth d is a sequence of d turns (role and text); its members are
    the conversations that start with it. Returns per node, from the root of
    depth 0 on: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``,
    the parent's ``conv_id``, null for the root; ``n_convs``, members;
    ``n_children``; ``n_leaves``, the childless nodes of its subtree;
    ``saved_tokens``, over its subtree (top included) the words of each node's
    last turn times its members but one; and ``ends_sha256``, the SHA-256 of the
    ids of the conversations that end there, ascending and joined by commas.

    Turns run by number, those without one first, then by role and text. Null
    roles and texts are empty. ``conversations`` may name conversations without
    turns, which are members of the root only. Rows without a conversation id
    belong to none and are left out. Other columns are ignored. No conversations
    give no nodes.

    Conversations are dealt to shards by ranges of path and id, so that copies of
    one conversation are split as well. Each shard is one sorted stream. Only
    nodes on the splitters' paths can span shards: their trie is broadcast, their
    partial totals are added up, and the ids that end there are hashed as a
    stream. Of the sampled paths around a boundary the shortest is the splitter;
    the broadcast holds at most that path for each shard.
    """
    ship_package()
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations, conv, turn, role, text), "conversation_paths")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = paths.sample(min(1.0, _SAMPLE * shards / max(paths.count(), 1)), seed=1).select("path", "conv_id")
    sampled = sorted((bytes(r.path), r.conv_id) for r in sample.toLocalIterator())
    near = max(1, len(sampled) // shards // 4)
    cuts = [len(sampled) * i // shards for i in range(1, shards)]
    splitters = sorted({min(sampled[max(0, c - near) : c + near + 1], key=lambda s: len(s[0])) for c in cuts if sampled})
    shared = spark.sparkContext.broadcast((splitters, Skeleton(path for path, _ in splitters)))

    @F.pandas_udf("int")
    def shard(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(shared.value[0], row) for row in zip(map(bytes, path), conv_id)], dtype="int32")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches(shard_nodes(streamed_rows(batches), shared.value[1]), _SHARD)

    dealt = paths.withColumn("shard", shard("path", "conv_id")).repartitionById(shards, F.col("shard"))
    nodes = stored(dealt.sortWithinPartitions("path", "conv_id").select("path", "conv_id", "words").mapInArrow(finish, _SHARD), "prefix_nodes")
    top = _skeleton_nodes(nodes, shared).join(_skeleton_ends(nodes), "node", "left")
    least = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    rest = nodes.where("node is null").join(F.broadcast(least), "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "of_parent"))
    columns = _NODE.split()
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return rest.select(*columns, F.col("ends").alias("ends_sha256")).unionByName(top.select(*columns, F.coalesce("ends_sha256", nothing).alias("ends_sha256")))


def _skeleton_nodes(nodes: DataFrame, shared) -> DataFrame:
    """The skeleton's nodes with their totals: sums over the shards, then over the skeleton's own subtrees."""
    sums = nodes.where("node is not null and ends is null").groupBy("node").agg(
        F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("words")
    )

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(streamed_rows(batches))
        if not rows:
            return
        skeleton = shared.value[1]
        _, least, members, children, leaves, saved, words = np.array(rows, np.int64).T
        children = children + np.bincount(skeleton.parent[1:], minlength=len(rows))
        leaves = leaves + skeleton.summed((children == 0).astype(np.int64))
        saved = saved + skeleton.summed((members - 1) * words)
        above = [None, *least[skeleton.parent[1:]].tolist()]
        columns = [least.tolist(), skeleton.depth, above, *(c.tolist() for c in (members, children, leaves, saved)), range(len(rows))]
        yield from row_batches(zip(*columns), _TOP)

    return sums.repartition(1).mapInArrow(total, _TOP)


def _skeleton_ends(nodes: DataFrame) -> DataFrame:
    """Hash of the ids that end at each skeleton node; runs of ids arrive in order and pass as a stream."""
    runs = nodes.where("node is not null and ends is not null").select("node", "conv_id", "ends")

    def digest(node: int, rows: Iterable[tuple]) -> tuple:
        seen, between = hashlib.sha256(), ""
        for _, _, ids in rows:
            seen.update((between + ids).encode())
            between = ","
        return node, seen.hexdigest()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches((digest(*group) for group in groupby(streamed_rows(batches), key=itemgetter(0))), _ENDS)

    return runs.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(hashed, _ENDS)
