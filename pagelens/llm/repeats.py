"""Removes passages that occur more than once anywhere in a corpus, byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelens._workers import ship_package
from pagelens.llm.common import joined_groups, stored

#: Bytes of the strings whose smallest hash in a passage decides where passages meet.
_ANCHOR = 48
#: Bytes hashed at a time, and bytes indexed at a time.
_CHUNK, _BLOCK = 1 << 20, 1 << 20
#: Segments under one anchor from which on their passages are compared by hash, not in one index.
_CROWD = 4096
#: Bits that hold a position beside its hash.
_PLACE_BITS = 24
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_SEPARATOR = 0xFF  # not a byte of UTF-8


def _packed(raw: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from every position on, as one number; zeros follow the end."""
    padded = np.append(raw, np.zeros(8, np.uint8))
    return np.ndarray((len(raw),), f"{order}u8", padded.data, 0, (1,)).astype(np.uint64)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a ^ (b * _PRIME >> np.uint64(29)) ^ b << np.uint64(7)) * _PRIME
    return mixed ^ mixed >> np.uint64(32)


def _anchors(hashed: np.ndarray, width: int) -> np.ndarray:
    """From every position on, where the smallest of ``width`` hashes is, the first of equals.

    Position and hash share 64 bits, so this goes in windows of less than
    2^24 hashes that overlap by what a passage spans.
    """
    found, step = [], (1 << _PLACE_BITS) - width
    low = np.uint64(_PLACE_BITS)
    for first in range(0, len(hashed), step):
        part = hashed[first : first + step + width - 1]
        least = part >> low << low | np.arange(len(part), dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            least[:-span] = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least[: span - width] = np.minimum(least[: span - width], least[width - span :])
        found.append((least[:step] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64) + first)
    return np.concatenate(found)


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Cuts the starts of all ``length``-byte passages into segments by the anchor that a passage holds.

    A passage's anchor is its substring of :data:`_ANCHOR` bytes with the
    smallest hash, the first of equals; neighbouring passages mostly share it.
    Equal passages have equal anchors, so they can be compared anchor by anchor.
    Returns text number, first start, number of starts and anchor hash.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    raw = np.frombuffer(b"".join(texts), np.uint8)
    if not (sizes >= length).any():
        return (np.empty(0, np.int64),) * 4
    eight = _packed(raw, "<")
    shift = lambda x, n: np.append(x[n:], np.zeros(min(n, len(x)), x.dtype))
    sixteen = _joined(eight, shift(eight, 8))
    hashed = _joined(_joined(sixteen, shift(sixteen, 16)), shift(sixteen, 32))
    anchor = _anchors(hashed, length - _ANCHOR + 1)
    text = np.repeat(np.arange(len(texts)), sizes)
    valid = np.arange(len(raw)) + length <= ends[text]
    change = np.ones(len(raw), bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(change)
    count = np.diff(first, append=len(raw))
    first, count = first[valid[first]], count[valid[first]]
    return text[first], first - (ends - sizes)[text[first]], count, hashed[anchor[first]].view(np.int64)


class RunLengthIndex:
    """Run-length Burrows-Wheeler index of byte strings, for the longest matches within them.

    Strings end in separators that equal nothing. Of the transform's runs of
    equal bytes, only the first and last entries are sampled, each with its text
    position and the length it shares with the neighbour before or after it in
    sorted order. Inside a run that length is one less than at the text position
    before, so the samples give it everywhere.
    """

    def __init__(self, strings: list[bytes]):
        sep = bytes([_SEPARATOR])
        self.text = np.frombuffer(sep.join(strings) + sep, np.uint8)
        order = self._sorted()
        n = len(order)
        before = self.text[order - 1]
        new = np.ones(n + 1, bool)
        new[1:n] = (before[1:] != before[:-1]) | (before[1:] == _SEPARATOR)
        heads, tails = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        self.heads = self._sampled(order, heads, -1)
        self.tails = self._sampled(order, tails, 1)

    def _sorted(self) -> np.ndarray:
        """Suffixes in order, by ranks of prefixes that triple in length until all differ."""
        n = len(self.text)
        pack = _packed(self.text, ">")
        stop = np.flatnonzero(self.text == _SEPARATOR)
        room = stop[np.searchsorted(stop, np.arange(n))] - np.arange(n)  # bytes before the separator
        cut = room < 8
        keep = np.uint64(8) * (np.uint64(7) - np.minimum(room, 7).astype(np.uint64))
        pack[cut] = pack[cut] >> keep[cut] << keep[cut]
        order = np.argsort(pack, kind="stable")
        differs = np.ones(n, bool)
        differs[1:] = (pack[order[1:]] != pack[order[:-1]]) | cut[order[1:]]
        depth = 8
        while True:
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(differs) - 1
            if differs.all():
                return order
            at = lambda k: np.append(rank[k:], np.zeros(min(k, n), np.int64))
            bits = n.bit_length()
            if 3 * bits < 64:
                key, depth = rank << 2 * bits | at(depth) << bits | at(2 * depth), 3 * depth
            else:
                key, depth = rank << bits | at(depth), 2 * depth
            order = np.argsort(key)
            differs[1:] = key[order[1:]] != key[order[:-1]]

    def _sampled(self, order: np.ndarray, ranks: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the sampled ranks, in text order, and the lengths shared with the next rank on a side."""
        other = ranks + side
        inside = (other >= 0) & (other < len(order))
        a, b = order[ranks[inside]], order[other[inside]]
        shared = np.zeros(len(a), np.int64)
        text = np.append(self.text, np.full(8, _SEPARATOR, np.uint8))
        pack = _packed(text, "<")
        open_ = np.arange(len(a))
        while len(open_):
            x, y = pack[a[open_] + shared[open_]], pack[b[open_] + shared[open_]]
            ends = (x ^ y) | _has_separator(x)
            same = np.where(ends == 0, 8, _low_bytes(ends))
            shared[open_] += same
            open_ = open_[same == 8]
        lengths = np.zeros(len(ranks), np.int64)
        lengths[inside] = shared
        place = order[ranks]
        by_place = np.argsort(place)
        return place[by_place], lengths[by_place]

    def matches(self) -> np.ndarray:
        """For every text position, the length of the longest match that starts there and also elsewhere."""
        at = np.arange(len(self.text))
        best = np.zeros(len(at), np.int64)
        for place, length in (self.heads, self.tails):
            last = np.searchsorted(place, at, side="right") - 1
            best = np.maximum(best, np.where(last >= 0, length[last] - (at - place[last]), 0))
        return best


def _has_separator(x: np.ndarray) -> np.ndarray:
    """The top bit of each byte that is a separator."""
    low = np.uint64(0x7F7F7F7F7F7F7F7F)
    return (x & low) + np.uint64(0x0101010101010101) & x & ~low


def _low_bytes(x: np.ndarray) -> np.ndarray:
    """Number of zero bytes below the lowest set bit."""
    return np.bitwise_count((x & -x) - np.uint64(1)).astype(np.int64) // 8


def _segment_rows(length: int):
    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once: set[int] = set()
        twice: set[int] = set()

        def third(c: int) -> bool:
            if c in once and c not in twice:
                twice.add(c)
                return False
            once.add(c)
            return c in twice

        for frame in frames:
            texts = [(t or "").encode("utf-8", "replace") for t in frame["text"]]
            keys = frame["key"].to_numpy()
            for part in _chunks(texts):
                own = texts[part]
                text, start, count, anchor = segments(own, length)
                places = zip(text.tolist(), start.tolist(), (start + count - 1 + length).tolist())
                content = np.fromiter((xxhash.xxh3_64_intdigest(own[t][a:b]) for t, a, b in places), np.uint64, len(text)).view(np.int64)
                again = np.fromiter(map(third, content.tolist()), bool, len(content))
                yield pd.DataFrame(
                    {"key": keys[part][text], "start": start, "count": count, "anchor": anchor, "content": content, "again": again}
                )
                if len(once) > 200_000:  # forgetting only leaves more rows to the shuffle
                    once.clear()
                    twice.clear()

    return rows


def _chunks(texts: list[bytes]) -> Iterator[slice]:
    first = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > _CHUNK:
            yield slice(first, i)
            first, size = i, 0
        size += len(t)
    yield slice(first, len(texts))


def repeated_starts(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Where passages of ``length`` bytes start that also start elsewhere in ``docs``.

    Returns ``key`` (the hash of a text), ``start`` and ``count``: passages from
    ``start`` to ``start + count - 1`` are repeated. Exact up to 64-bit hashes.

    Passages meet by anchor (:func:`segments`). Equal segments are found by
    hash; of copies within a task, only the first two go on. Only
    segments that differ under one anchor, at the edges of copied passages and
    around edits, are fetched as text and indexed. Under the anchor of a line
    that very many texts hold in different surroundings, these are too many for
    one index; there, each passage is hashed and the hashes are counted.
    """
    ship_package()
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.xxhash64(body).alias("key"), body.alias("text"))
    schema = "key long, start int, count int, anchor long, content long, again boolean"
    found = stored(texts.mapInPandas(_segment_rows(length), schema), "segments")
    order = Window.partitionBy("anchor").orderBy("content")
    before, after = F.lag("content").over(order), F.lead("content").over(order)
    size = F.count("*").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    beside = found.where("not again").select("*", before.alias("c1"), after.alias("c2"), (size > _CROWD).alias("crowded"))
    same = F.coalesce(F.col("c1") == F.col("content"), F.lit(False)) | F.coalesce(F.col("c2") == F.col("content"), F.lit(False))
    other = F.coalesce(F.col("c1") != F.col("content"), F.lit(False)) | F.coalesce(F.col("c2") != F.col("content"), F.lit(False))
    judged = stored(
        beside.select("key", "start", "count", "anchor", "crowded", same.alias("whole"), other.alias("compare")).where("whole or compare"), "judged"
    )
    whole = judged.where("whole").select("key", "start", "count").union(found.where("again").select("key", "start", "count"))

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[int] = set()  # copies of a text come to the same task and are cut once
        for frame in frames:
            frame = frame[~frame["key"].isin(done)].drop_duplicates("key")
            done.update(frame["key"])
            rows = [
                (k, s["start"], s["count"], s["anchor"], s["whole"], raw[s["start"] : s["start"] + s["count"] - 1 + length])
                for k, t, list_ in zip(frame["key"], frame["text"], frame["s"])
                for raw in [t.encode("utf-8", "replace")]
                for s in list_
            ]
            yield pd.DataFrame(rows, columns=["key", "start", "count", "anchor", "whole", "bytes"])

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in joined_groups(frames, "anchor"):
            sizes = frame["bytes"].str.len().to_numpy().cumsum()
            group = frame["anchor"].ne(frame["anchor"].shift()).cumsum()
            block = pd.Series(sizes // _BLOCK).groupby(group.to_numpy()).transform("first")
            for _, part in frame.groupby(block.to_numpy()):
                yield _edges(part.reset_index(drop=True), length)

    def fetched(rows: DataFrame) -> DataFrame:
        wanted = rows.groupBy("key").agg(F.collect_set(F.struct("start", "count", "anchor", "whole")).alias("s"))
        return texts.join(wanted, "key").mapInPandas(cut, "key long, start int, count int, anchor long, whole boolean, bytes binary")

    few = fetched(judged.where("compare and not crowded"))
    edges = few.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "key long, start int, count int")
    crowds = judged.where("compare and crowded")
    if crowds.isEmpty():
        return whole.union(edges)
    schema = "key long, start int, whole boolean, passage long"
    passages = stored(fetched(crowds).mapInPandas(_passage_rows(length), schema), "passages")
    repeated = passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
    one_by_one = passages.where("not whole").join(repeated, "passage", "left_semi").select("key", "start", F.lit(1).alias("count"))
    return whole.union(edges).union(one_by_one)


def _passage_rows(length: int):
    """The hash of every passage of the segments, one row each."""

    def rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), 4096):
                part = frame.iloc[i : i + 4096]
                counts = part["count"].to_numpy()
                hashes = (xxhash.xxh3_64_intdigest(raw[k : k + length]) for raw, n in zip(part["bytes"], counts) for k in range(n))
                total = int(counts.sum())
                yield pd.DataFrame(
                    {
                        "key": part["key"].to_numpy().repeat(counts),
                        "start": part["start"].to_numpy().repeat(counts) + np.arange(total) - (counts.cumsum() - counts).repeat(counts),
                        "whole": part["whole"].to_numpy().repeat(counts),
                        "passage": np.fromiter(hashes, np.uint64, total).view(np.int64),
                    }
                )

    return rows


def _edges(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated starts within segments that aren't repeated as a whole."""
    rows = rows.drop_duplicates(["key", "start", "anchor"]).reset_index(drop=True)
    hit = RunLengthIndex(rows["bytes"].tolist()).matches() >= length
    sizes = rows["bytes"].str.len().to_numpy() + 1
    first = np.cumsum(sizes) - sizes
    change = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    start, end = change[::2], change[1::2]
    owner = np.searchsorted(first, start, side="right") - 1
    keep = ~rows["whole"].to_numpy()[owner]
    start, end, owner = start[keep], end[keep], owner[keep]
    return pd.DataFrame(
        {"key": rows["key"].to_numpy()[owner], "start": rows["start"].to_numpy()[owner] + start - first[owner], "count": end - start}
    )


def spans(starts: list[int], counts: list[int], length: int) -> list[tuple[int, int]]:
    """Maximal byte ranges that the passages cover."""
    out: list[list[int]] = []
    for a, n in sorted(zip(starts, counts)):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], a + n - 1 + length)
        else:
            out.append([a, a + n - 1 + length])
    return [(a, b) for a, b in out]


def _kept(text: str | None, starts: list | None, length: int) -> tuple[bytes, list[tuple[int, int]], bytes]:
    raw = (text or "").encode("utf-8", "replace")
    gone = [] if starts is None else spans([s["start"] for s in starts], [s["count"] for s in starts], length)
    edges = [0, *(x for span in gone for x in span), len(raw)]
    return raw, gone, b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _with_starts(docs: DataFrame, text: str, length: int) -> DataFrame:
    """The rows as ``row``, their text as ``text`` and its repeated ``starts``."""
    found = repeated_starts(docs, text, length).groupBy("key").agg(F.collect_set(F.struct("start", "count")).alias("starts"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text] or [F.lit(None).alias("_")])
    keyed = docs.select(row.alias("row"), F.col(text).alias("text"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("key"))
    return keyed.join(found, "key", "left")


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """``docs`` without the bytes of passages of ``length`` bytes that start anywhere else too.

    Copies in the same document and overlapping ones count; matches never cross
    rows, and all are judged on the texts as given. Null texts become empty.
    Repeated rows are copies of each other. Characters cut in the middle go as
    a whole. All rows and the other columns stay as they are.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_kept(t, s, length)[2].decode("utf-8", "ignore") for t, s in zip(texts, found)], dtype=object)

    kept = _with_starts(docs, text, length).select("row", cut("text", "starts").alias("kept"))
    return kept.select(*[F.col("kept").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def repeat_digests(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = 200) -> DataFrame:
    """What :func:`remove_repeats` takes from each row, byte for byte.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept_sha256``, the digest of the bytes that stay.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def of(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        cut = [_kept(t, s, length) for t, s in zip(texts, found)]
        rows = [(len(raw), len(raw) - len(kept), len(gone), hashlib.sha256(kept).hexdigest()) for raw, gone, kept in cut]
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return _with_starts(rows, "text", length).select("row.doc_id", of("text", "starts").alias("d")).select("doc_id", "d.*")
