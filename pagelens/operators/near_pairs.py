"""All pairs of vectors with a high dot product, without scoring most of the others.

Vectors are grouped around centres. Seen from a centre, every vector has a part
along it and a rest across it. With the least and greatest part along the centre
and the greatest rest in a group, the dot product of a vector with any member is
at most ``max(along * least, along * greatest) + across * rest``. A vector meets
a group's members only if that reaches the threshold, and only if the border
between its own group and the other one is no further away than a partner can
be. So no pair is lost. The centres only decide how many pairs are skipped, and so
does keeping the few unusually long vectors in groups of their own.

Groups are packed into blocks of near groups, each held by a task or more. A vector
travels once to every block with groups that it meets, not once to every group.
Equal vectors travel and are scored together, however many ids share them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelens._workers import ship_package
from pagelens.operators.scoring import best_per_pair, padded

#: Bytes of vectors sampled to place the centres, and centres at most; both are bounds on the driver's work.
_SAMPLE_BYTES, _CENTRES = 32 << 20, 4096
_ROWS = 2048
#: Products of vectors and groups that are worked out at once.
_BOUNDS = 1 << 20
#: Bytes of vectors that a task holds while others pass by.
_BLOCK_BYTES = 128 << 20
#: Ids with equal vectors that travel in one row, and pairs of ids that leave a task at a time.
_IDS, _PAIRS = 256, 1 << 17


def place_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of about ``count`` groups of directions, by k-means on a sample."""
    length = np.linalg.norm(sample, axis=1, keepdims=True)
    unit = (sample / np.where(length > 0, length, 1)).astype(np.float32)
    centres = unit[np.random.default_rng(1).permutation(len(unit))[:count]]
    for _ in range(rounds):
        home = np.concatenate([(unit[i : i + _ROWS] @ centres.T).argmax(axis=1) for i in range(0, len(unit), _ROWS)])
        order = np.argsort(home, kind="stable")
        groups, first = np.unique(home[order], return_index=True)
        sums = np.add.reduceat(unit[order], first, axis=0)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres.astype(np.float64)


def _alike(vectors: DataFrame) -> DataFrame:
    """``ids`` and the ``embedding`` they share; more than a few ids take several rows. Repeated rows count once."""
    # All steps find their rows together by the hash, so vectors are shuffled once.
    rows = vectors.select("id", "embedding", F.xxhash64("embedding").alias("hash")).repartition("hash").distinct()
    place = F.row_number().over(Window.partitionBy("hash", "embedding").orderBy("id"))
    parts = rows.withColumn("part", F.floor((place - 1) / _IDS)).groupBy("hash", "embedding", "part")
    return parts.agg(F.collect_list("id").alias("ids")).select("ids", "embedding")


def _seen_from(centres: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's part along every centre, and the length of its rest."""
    along = x @ centres.T
    return along, np.sqrt(np.maximum((x * x).sum(axis=1)[:, None] - along * along, 0))


def _grouped(vectors: DataFrame, centres: np.ndarray, usual: float) -> DataFrame:
    """``ids``, ``embedding``, and the group ``home`` with the parts ``along`` and ``across`` its centre.

    Each centre has two groups: one for vectors up to the ``usual`` length, and
    ``len(centres)`` higher, one for longer ones.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in (rb.slice(i, _ROWS) for rb in batches for i in range(0, rb.num_rows, _ROWS)):
            along, across = _seen_from(shared.value, padded(rb.column("embedding"), shared.value.shape[1]))
            home, row = along.argmax(axis=1), np.arange(len(along))
            along, across = along[row, home], across[row, home]
            home = home + len(shared.value) * (np.hypot(along, across) > usual)
            columns = [*rb.select(["ids", "embedding"]).columns, pa.array(home, pa.int32()), pa.array(along), pa.array(across)]
            yield pa.RecordBatch.from_arrays(columns, names=["ids", "embedding", "home", "along", "across"])

    return vectors.mapInArrow(run, "ids array<string>, embedding array<float>, home int, along double, across double")


def _visits(grouped: DataFrame, centres: np.ndarray, least: np.ndarray, most: np.ndarray, rest: np.ndarray, length: np.ndarray, threshold: float) -> DataFrame:
    """``ids``, ``embedding``, ``home`` and ``groups``: the own one and others that may hold a partner.

    ``length`` is that of the longest vector in each group. Of two groups only
    one visits the other, and each visits about half of its partners.
    """
    shared = grouped.sparkSession.sparkContext.broadcast((centres, least, most, rest, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, least, most, rest, length = shared.value
        occupied = least <= most
        apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
        step = max(1, _BOUNDS // len(least))
        for rb in (rb.slice(i, step) for rb in batches for i in range(0, rb.num_rows, step)):
            x, own = padded(rb.column("embedding"), centres.shape[1]), rb.column("home").to_numpy()[:, None]
            along, across = _seen_from(centres, x)
            # Members are nearer to their own centre, so a partner lies beyond the border between both centres.
            nearest = own[:, 0] % len(centres)
            beyond = np.tile(along[np.arange(len(x)), nearest][:, None] - along, 2)
            reach = np.sqrt(np.maximum((x * x).sum(axis=1)[:, None] + length * length - 2 * threshold, 0) + 1e-9 * (1 + length * length))
            along, across = np.tile(along, 2), np.tile(across, 2)
            bound = np.maximum(along * least, along * most) + across * rest
            slack = 1e-9 * (1 + np.abs(bound))  # for rounding
            near = beyond <= reach * np.tile(apart[nearest], 2) + slack
            ahead = np.arange(len(least)) - own
            row, group = np.nonzero((bound + slack >= threshold) & near & np.where(ahead % 2 == 0, ahead >= 0, ahead < 0) & occupied)
            ends = np.searchsorted(row, np.arange(len(along) + 1)).astype(np.int32)
            groups = pa.ListArray.from_arrays(pa.array(ends), pa.array(group.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*rb.columns, groups], names=["ids", "embedding", "home", "groups"])

    return grouped.select("ids", "embedding", "home").mapInArrow(run, "ids array<string>, embedding array<float>, home int, groups array<int>")


def _dealt(visits: DataFrame, first: np.ndarray, last: np.ndarray) -> DataFrame:
    """One row per vector and block that it visits, with its ``groups`` there; a group lies in the blocks ``first`` to ``last``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            row, group = _flat(rb.column("groups"))
            block = first[group]
            more = np.repeat(np.arange(len(group)), last[group] - block + 1)
            block = block[more] + np.arange(len(more)) - np.searchsorted(more, more)
            row, group = row[more], group[more]
            order = np.lexsort((row, block))
            row, group, block = row[order], group[order], block[order]
            starts = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
            groups = pa.ListArray.from_arrays(pa.array([*starts, len(row)], pa.int32()), pa.array(group, pa.int32()))
            columns = [*rb.select(["ids", "embedding", "home"]).take(pa.array(row[starts])).columns, groups, pa.array(block[starts], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["ids", "embedding", "home", "groups", "block"])

    return visits.mapInArrow(run, "ids array<string>, embedding array<float>, home int, groups array<int>, block int")


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values of all list items."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()


def _id_pairs(guests: pa.Array, members: pa.Array, guest: np.ndarray, member: np.ndarray, score: np.ndarray, inside: bool) -> Iterator[pa.RecordBatch]:
    """Every id of a guest with every id of its member. ``inside`` a group both visit each other, so one order is enough."""
    start, size = guests.offsets.to_numpy()[guest], guests.value_lengths().to_numpy()[guest]
    first, width = members.offsets.to_numpy()[member], members.value_lengths().to_numpy()[member]
    ends = np.cumsum(size.astype(np.int64) * width)
    a = 0
    while a < len(ends):
        done = ends[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(ends, done + _PAIRS, side="right")))
        pair = np.repeat(np.arange(a, b), np.diff(ends[a:b], prepend=done))
        at = np.arange(len(pair)) - (np.r_[done, ends[a : b - 1]] - done)[pair - a]
        left = guests.values.take(pa.array(start[pair] + at // width[pair]))
        right = members.values.take(pa.array(first[pair] + at % width[pair]))
        found = pa.RecordBatch.from_arrays([left, right, pa.array(score[pair].astype(np.float32))], names=["query_id", "doc_id", "similarity"])
        yield found.filter(pc.less(left, right) if inside else pc.not_equal(left, right))
        a = b


def _meetings(rows: DataFrame, width: int, threshold: float) -> DataFrame:
    """Scores vectors that visit a block against its members, which come first, group by group. Each pair of vectors meets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, homes, held, members = [], [], [], None
        for rb in batches:
            cut = int(np.searchsorted(rb.column("visits").to_numpy(), 1))
            if cut:
                own = rb.slice(0, cut)
                ids.append(own.column("ids"))
                homes.append(own.column("home").to_numpy())
                held.append(padded(own.column("embedding"), width).astype(np.float32))
            if cut == rb.num_rows or not ids:
                continue
            if members is None:
                home = np.concatenate(homes)
                order = np.argsort(home, kind="stable")
                names, home, members = pa.concat_arrays(ids).take(pa.array(order)), home[order], np.concatenate(held)[order]
                held.clear()
            guests = rb.slice(cut)
            asking, from_home = pa.concat_arrays([guests.column("ids")]), guests.column("home").to_numpy()
            x = padded(guests.column("embedding"), width)
            row, group = _flat(guests.column("groups"))
            order = np.lexsort((from_home[row] == group, group))
            row, group = row[order], group[order]
            inside = from_home[row] == group
            cuts = [*np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(inside, prepend=False) != 0)), len(group)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                low, high = np.searchsorted(home, [group[a], group[a] + 1])
                for i in range(low, high, _ROWS):
                    s = x[row[a:b]] @ members[i : min(i + _ROWS, high)].astype(np.float64).T
                    guest, member = np.nonzero(s >= threshold)
                    yield from _id_pairs(asking, names, row[a:b][guest], i + member, s[guest, member], bool(inside[a]))

    return rows.mapInArrow(run, "query_id string, doc_id string, similarity float")


def near_pairs(vectors: DataFrame, threshold: float, part_rows: int = 4096) -> DataFrame:
    """Pairs of different ids with a dot product of at least ``threshold``: ``query_id < doc_id`` and ``similarity``.

    ``vectors`` has ``id`` and a finite, non-empty ``embedding``; shorter ones
    count as filled up with zeros. Repeated rows count once. Blocks have equally
    many members, about ``part_rows`` or more, so a crowded group is the work of
    many tasks.

    Pairs leave the task that finds them. Only if an id has several vectors are
    they shuffled, for the best score of each pair.
    """
    ship_package()
    vectors = _alike(vectors).persist()
    n, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = width or 1
    several = vectors.select(F.explode("ids").alias("id")).groupBy("id").count().where("count > 1").limit(1).count()
    count = min(_CENTRES, 4 * math.isqrt(n) + 1)
    rows = min(n, 16 * count, _SAMPLE_BYTES // (4 * width))
    sample = vectors.select("embedding").sample(min(1.0, rows / max(n, 1)), seed=1).toArrow().column("embedding")
    known = padded(sample.combine_chunks(), width) if len(sample) else np.eye(1, width)
    centres = place_centres(known, count)
    centres = centres[np.argsort((centres @ place_centres(centres, math.isqrt(len(centres))).T).argmax(axis=1), kind="stable")]
    grouped = _grouped(vectors, centres, 1.1 * float(np.median(np.linalg.norm(known, axis=1)))).persist()
    least, most, rest, length = (np.full(2 * len(centres), x) for x in (1.0, -1.0, 0.0, 0.0))  # an empty group's least is above its most
    members = np.zeros(2 * len(centres), np.int64)
    figures = F.min("along"), F.max("along"), F.max("across"), F.max(F.hypot("along", "across")), F.count("*")
    for home, low, high, across, longest, size in grouped.groupBy("home").agg(*figures).collect():
        least[home], most[home], rest[home], length[home], members[home] = low, high, across, longest, size
    vectors.unpersist()  # the grouped vectors are there by now
    tasks = 2 * max(8, vectors.sparkSession.sparkContext.defaultParallelism)
    blocks = min(-(-n // part_rows), max(2 * math.isqrt(tasks), -(-n * width * 4 // _BLOCK_BYTES))) or 1
    shares, block_rows = -(-tasks // blocks), max(1, -(-n // blocks))
    before = np.cumsum(members) - members
    first, last = before // block_rows, (before + np.maximum(members, 1) - 1) // block_rows
    spread = F.pmod(F.xxhash64("ids", "embedding"), F.lit(1 << 30))
    places = vectors.sparkSession.createDataFrame(list(zip(range(len(members)), before.tolist(), members.tolist())), "home int, before long, members long")
    block = F.floor((F.col("before") + spread % F.col("members")) / block_rows).cast("int")
    own = grouped.join(F.broadcast(places), "home").select("ids", "embedding", "home", F.array().cast("array<int>").alias("groups"), block.alias("block"), F.lit(0).alias("visits"))
    own = own.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    asking = _dealt(_visits(grouped, centres, least, most, rest, length, threshold), first, last)
    asking = asking.withColumn("visits", F.lit(1)).withColumn("share", (spread % shares).cast("int"))
    both = own.unionByName(asking).repartitionById(blocks * shares, F.col("block") * shares + F.col("share")).sortWithinPartitions("visits")
    found = _meetings(both, width, threshold)
    pairs = found.select(F.least("query_id", "doc_id").alias("query_id"), F.greatest("query_id", "doc_id").alias("doc_id"), "similarity")
    return best_per_pair(pairs) if several else pairs
