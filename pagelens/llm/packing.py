"""Packs tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import functools
import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from operator import neg

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelens._workers import ship_package
from pagelens.llm.common import stored

#: How the ``ByteLevel`` pre-tokenizer of the ``tokenizers`` library splits a text.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same where no two white-space characters are adjacent; it needs no look-ahead.
_SPLIT_SINGLE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
_several_spaces = re.compile(r"\s\s").search


def byte_letters() -> dict[str, int]:
    """The bytes that the letters of a byte-level vocabulary stand for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Ids:
    """Ids of texts under a byte-level BPE file of the ``tokenizers`` library, as little-endian 32-bit bytes.

    The file's vocabulary runs in ``tiktoken``, which merges in the order of
    the ids and is several times as fast. Texts are first split at the file's
    added tokens, which have one id each, as that library does by default.
    """

    def __init__(self, file: str):
        import tiktoken

        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{file}: added tokens that depend on the text around them are not supported")
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})").split
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in self.added}
        self.any, self.single = (
            tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={})
            for name, split in (("any", _SPLIT), ("single", _SPLIT_SINGLE))
        )

    def __call__(self, text: str) -> bytes:
        parts = self.split(text)
        return b"".join(self.added[part] if i % 2 else self._ordinary(part) for i, part in enumerate(parts))

    def _ordinary(self, text: str) -> bytes:
        coder = self.any if _several_spaces(text) else self.single
        return np.array(coder.encode_ordinary(text), "<u4").tobytes()


@functools.cache
def ids_of(file: str) -> Ids:
    """The encoder of a tokenizer file, kept as long as the process lives."""
    return Ids(file)


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of ``n`` ids; over ``size``, the first piece takes the odd rest."""
    first = n if n <= size else n % size or size
    return [(0, first)] + [(start, size) for start in range(first, n, size)]


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The pieces of every document: place, length and checksum, numbered per task and length."""

    def pieces(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = ids_of(tokenizer_file), np.array([end_id], "<u4").tobytes()
        seen = np.zeros(size + 1, np.int64)
        task = TaskContext.get().partitionId()
        for frame in frames:
            rows = []
            for doc, body in zip(frame["doc_id"], frame["text"]):
                ids = memoryview(encode(body or "") + end)
                for piece, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc, piece, start, length, crc, task, seen[length]))
                    seen[length] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"]
            out = pd.DataFrame(rows, columns=names)
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"
    )


def best_configurations(sizes: list[int], counts: list[int], room: int) -> list[tuple[np.ndarray, float]]:
    """How often to use which filling of a sequence, so that few sequences hold ``counts`` items of ``sizes``.

    The linear programme over all fillings, solved by adding the filling that
    a knapsack over the current prices finds best until none helps.
    """
    m = len(sizes)
    basis = np.diag([float(room // s) for s in sizes])
    amount = np.array(counts, float) / basis.diagonal()
    inverse = np.linalg.inv(basis)
    for step in range(60 * m):
        prices = inverse.sum(axis=0)
        worth = np.zeros(room + 1)
        last = np.full(room + 1, -1)
        for i, s in enumerate(sizes):
            if prices[i] > 1e-12:
                for k in range(1, room // s + 1):  # unbounded: each pass allows one more of this size
                    better = worth[:-s] + prices[i] > worth[s:] + 1e-12
                    if not better.any():
                        break
                    worth[s:] = np.where(better, worth[:-s] + prices[i], worth[s:])
                    last[s:] = np.where(better, i, last[s:])
        if worth[room] <= 1 + 1e-7:
            break
        filling, left = np.zeros(m), room
        while left > 0 and last[left] >= 0:
            filling[last[left]] += 1
            left -= sizes[last[left]]
        if prices @ filling <= 1 + 1e-9:
            break
        change = inverse @ filling
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        amount = np.maximum(amount - ratio[out] * change, 0)
        amount[out] = ratio[out]
        basis[:, out] = filling
        inverse = np.linalg.inv(basis)
    return [(basis[:, i], amount[i]) for i in range(m)]


class Plan:
    """Where the items of each length go, as runs of equal steps.

    A row ``(length, first, count, bin, offset)`` puts the items ``first`` to
    ``first + count - 1`` of a length at ``offset`` of ``count`` bins in a row.
    The plan has few rows however many items there are.
    """

    def __init__(self, counts: np.ndarray, room: int):
        self.room, self.left, self.used = room, counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.bins = 0
        #: Bins with equal room left, as (first bin, count) under the room.
        self.open: dict[int, list[tuple[int, int]]] = {}

    def put(self, length: int, first: int, count: int, free: int) -> None:
        """One item of ``length`` in each of ``count`` bins that have ``free`` left."""
        self.rows.append((length, int(self.used[length]), count, first, self.room - free))
        self.used[length] += count
        self.left[length] -= count
        self.open.setdefault(free - length, []).append((first, count))

    def fit(self, length: int) -> None:
        """All remaining items of ``length``, each where the least room is left; new bins when none has enough."""
        while self.left[length]:
            free = min((f for f, bins in self.open.items() if f >= length and bins), default=None)
            if free is None:
                n = -(-int(self.left[length]) // (self.room // length))
                self.open.setdefault(self.room, []).append((self.bins, n))
                self.bins += n
                continue
            first, count = self.open[free].pop()
            take = min(count, int(self.left[length]))
            if take < count:
                self.open[free].append((first + take, count - take))
            self.put(length, first, take, free)


def grouped_plan(counts: np.ndarray, room: int, groups: int, share: float, small: int = 64) -> Plan:
    """Packs ``counts[length]`` items of each length into bins of ``room``.

    Linear grouping: lengths over ``room / small`` are sorted and split into
    ``groups`` groups of about equal numbers of items, each rounded up to its
    longest. The best fillings for these few sizes are found by
    :func:`best_configurations`; a ``share`` of them is used. Real items take
    the places, longest first.
    Then all other items go, longest first, where the least room is left.
    """
    out = Plan(counts, room)
    large = [n for n in range(room, room // small, -1) if counts[n]]
    total = sum(int(counts[n]) for n in large)
    members: list[list[int]] = []
    before, last = 0, -1
    for n in large:
        group = before * groups // total
        if group != last:
            members.append([])
            last = group
        members[-1].append(n)
        before += int(counts[n])
    sizes = [m[0] for m in members]
    wanted = [sum(int(counts[n]) for n in m) for m in members]
    fillings = best_configurations(sizes, wanted, room) if sizes else []
    for filling, times in sorted(fillings, key=lambda x: tuple(-x[0])):
        places = [i for i, copies in enumerate(filling.astype(int)) for _ in range(copies)]
        # Last places take other items than planned, so later fillings may have to stop early.
        there = [sum(int(out.left[n]) for n in members[i]) // places[:-1].count(i) for i in set(places[:-1])]
        times = min([int(share * times + 1e-6), *there])
        runs = [(out.bins, times, room)] if times else []
        out.bins += times
        for group in places[:-1] + [None]:  # the last place takes the longest item that fits what is really left
            after = []
            for first, count, free in runs:
                while count:
                    choice = members[group] if group is not None else large[bisect_left(large, -free, key=neg) :]
                    length = next((n for n in choice if out.left[n]), None)
                    if length is None:
                        after.append((first, count, free))
                        break
                    take = min(count, int(out.left[length]))
                    out.put(length, first, take, free)
                    out.open[free - length].pop()
                    after.append((first, take, free - length))
                    first, count = first + take, count - take
            runs = after
        for first, count, free in runs:
            out.open.setdefault(free, []).append((first, count))
    for length in range(room, 0, -1):
        if out.left[length]:
            out.fit(length)
    return out


def plan(counts: np.ndarray, room: int) -> Plan:
    """The plan with the fewest bins among a few numbers of groups and shares of the fillings."""
    plans = [grouped_plan(counts, room, groups, share) for groups in (16, 32, 48) for share in (1, 0.5)]
    plans.append(grouped_plan(counts, room, 1, 0))  # no planned fillings: best fit alone
    return min(plans, key=lambda p: p.bins - sum(n for _, n in p.open.get(room, [])))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 2, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document's pieces with the sequence and offset they are packed at.

    A document is its ids and ``end_id``; a null text is empty and so one id
    long. Only documents over ``size`` are cut. Returns ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``;
    repeated rows are packed as often as they come.

    Only the number of pieces of each length reaches the driver, where the
    packing is planned for lengths. Pieces then find their place by length and
    number, which are counted per task, so nothing is sorted or gathered.
    """
    ship_package()
    pieces = stored(token_pieces(docs, tokenizer_file, size, end_id, text, doc_id), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    steps = pd.DataFrame(plan(counts, size).rows, columns=["length", "first", "count", "bin", "offset"], dtype="int64")
    steps = steps.sort_values(["length", "first"]).to_numpy()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = F.sum("n").over(earlier) - F.col("n")
    firsts = per_task.select("length", "task", base.alias("base"))

    def placed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = steps[:, 0] << 48 | steps[:, 1]
        for frame in frames:
            number = (frame["base"] + frame["place"]).to_numpy()
            at = np.searchsorted(starts, frame["length"].to_numpy() << 48 | number, side="right") - 1
            frame["sequence_id"] = steps[at, 3] + number - steps[at, 1]
            frame["offset"] = steps[at, 4]
            yield frame[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]].astype({"doc_id": "Int64"})

    return pieces.join(firsts, ["length", "task"]).mapInPandas(
        placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )

