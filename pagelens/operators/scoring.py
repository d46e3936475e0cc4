"""Exact vector scoring: a broadcast path for a bounded query side, blocks beyond it.

Per pair, the score is the dot product over the shorter length, summed in
double and rounded to float. A null or empty vector scores 0.0; a null or NaN
element among the multiplied ones gives no score. When an id has several
vectors, the pair takes its highest score. Identical vector rows are
removed first (a partial aggregate, so heavy copies collapse map-side).

Two physical strategies give the same rows:

* **Broadcast.** When the distinct query vectors fit a checked byte bound,
  they are broadcast once and every task scores its pages against all of them.
* **Blocks.** Otherwise queries are hashed by id into blocks sized by bytes.
  Each task holds one block while its share of the pages passes by in a stream.
  Nothing passes through the driver.

Pages reach a task in the order of their ids, so all vectors of a page follow
each other and a pair is finished when the next page begins: pairs leave the
task where they were scored and are never shuffled. For top k, each task keeps
every query's best k pages (ties by lower ``doc_id``), so only ``k`` candidates
per query and task reach the final shuffle, where a window picks the global top k.

Inverted-file search scores keyed blocks, which are co-grouped instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelens._workers import ship_package

_NO_BAD = np.iinfo(np.int64).max
_OUT_SCHEMA = "query_id string, doc_id string, similarity float"
_OUT_NAMES = ["query_id", "doc_id", "similarity"]
_OUT_ROWS = 1 << 17
#: Vectors turned into a matrix, or multiplied as doubles, at a time.
_VECTORS = 1 << 10
#: Scores looked through at a time for a query's best pages.
_SCORES = 1 << 18


@dataclass(frozen=True)
class BlockSizes:
    """Byte and row bounds of the scoring strategies.

    ``broadcast_bytes`` bounds the query side that may be broadcast and
    ``query_block_bytes`` a block of it that one task holds; a task scores at most
    ``query_chunk x page_chunk`` pairs at a time (16 MB of floats at the defaults).
    ``min_page_blocks`` is the number of tasks that share the pages of a query
    block, by default as many as keep all cores busy. When every pair is kept, a
    co-grouped block pair emits at most ``max_pairs_per_block`` rows.
    ``scoring_tasks`` merges page partitions (without a shuffle) into that
    many broadcast scoring tasks, by default one per core; each task sends at
    most ``k`` candidates per query to the merge, so fewer, larger tasks shrink
    that shuffle when the query set is very large.
    """

    broadcast_bytes: int = 64 << 20
    query_block_bytes: int = 64 << 20
    page_block_bytes: int = 64 << 20
    query_chunk: int = 1024
    page_chunk: int = 4096
    min_page_blocks: int | None = None
    strategy: str = "auto"
    max_pairs_per_block: int = 1 << 24
    scoring_tasks: int | None = None


def distinct_vectors(df: DataFrame, id_col: str, vec_col: str = "embedding") -> DataFrame:
    """``(id, embedding)`` with identical rows kept once."""
    return df.select(F.col(id_col).alias("id"), F.col(vec_col).cast("array<float>").alias("embedding")).distinct()


# Matrix helpers -----------------------------------------------------------------------------


def _arr(col) -> pa.Array:
    if isinstance(col, pa.ChunkedArray):
        return col.combine_chunks() if col.num_chunks else pa.array([], col.type)
    return col


def _to_matrix(ids, vecs, width: int):
    """Sort rows by id; return ids, padded matrix of the vectors' own type, lengths, first bad index."""
    ids_np = np.asarray(_arr(ids).to_pylist(), dtype=object)
    order = np.argsort(ids_np, kind="stable")
    ids_np = ids_np[order]
    arr = _arr(vecs)
    n = len(arr)
    lens = pc.fill_null(pc.list_value_length(arr), 0).to_numpy(zero_copy_only=False).astype(np.int64)[order]
    mat = np.zeros((n, width), dtype=arr.type.value_type.to_pandas_dtype())
    bad = np.full(n, _NO_BAD, dtype=np.int64)
    for a in range(0, n, _VECTORS):
        some = lens[a : a + _VECTORS]
        values = pc.list_flatten(arr.take(pa.array(order[a : a + _VECTORS], pa.int64()))).to_numpy(zero_copy_only=False)
        rows = a + np.repeat(np.arange(len(some)), some)
        cols = np.arange(len(values)) - np.repeat(np.cumsum(some) - some, some)
        nan = np.isnan(values)
        if nan.any():
            np.minimum.at(bad, rows[nan], cols[nan])
            values = np.where(nan, 0, values)
        mat[rows, cols] = values
    return ids_np, mat, lens, bad


def padded(arr: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` doubles, filled up with zeros."""
    lens = pc.fill_null(pc.list_value_length(arr), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    n = len(arr)
    mat = np.zeros((n, width), dtype=np.float64)
    total = int(lens.sum())
    if total:
        vals = pc.list_flatten(arr).to_numpy(zero_copy_only=False).astype(np.float64)
        rows = np.repeat(np.arange(n), lens)
        starts = np.cumsum(lens) - lens
        cols = np.arange(total) - np.repeat(starts, lens)
        keep = cols < width
        mat[rows[keep], cols[keep]] = vals[keep]
    return mat


def _group_starts(sorted_ids: np.ndarray) -> np.ndarray:
    if len(sorted_ids) == 0:
        return np.zeros(0, dtype=np.int64)
    change = np.ones(len(sorted_ids), dtype=bool)
    change[1:] = sorted_ids[1:] != sorted_ids[:-1]
    return np.flatnonzero(change)


def _bounds(starts: np.ndarray, n: int, chunk: int) -> list[int]:
    """Chunk boundaries of at least ``chunk`` rows that never split an id."""
    b = [0]
    for st in starts[1:]:
        if st - b[-1] >= chunk:
            b.append(int(st))
    b.append(n)
    return b


def _width(*cols) -> int:
    w = 0
    for c in cols:
        if len(c):
            m = pc.max(pc.list_value_length(c)).as_py()
            w = max(w, m or 0)
    return w


def _pad(mat: np.ndarray, width: int) -> np.ndarray:
    if mat.shape[1] >= width:
        return mat
    return np.pad(mat, ((0, 0), (0, width - mat.shape[1])))


def _local_top_k(s: np.ndarray, k: int):
    """Rows and columns of each row's best k finite scores, ties by lower column."""
    n_cols = s.shape[1]
    valid = ~np.isnan(s)
    if n_cols <= k:
        return np.nonzero(valid)
    key = np.where(valid, -s.astype(np.float64), np.inf)
    kth = np.partition(key, k - 1, axis=1)[:, k - 1]
    lt = key < kth[:, None]
    eq = (key == kth[:, None]) & valid
    need = k - lt.sum(axis=1)
    take_eq = eq & (np.cumsum(eq, axis=1) <= need[:, None])
    return np.nonzero(lt | take_eq)


class _Side:
    """One side's rows as a sorted, padded matrix with per-id group starts."""

    def __init__(self, ids, vecs, width: int):
        self.ids, self.mat, self.lens, self.bad = _to_matrix(ids, vecs, width)
        self.starts = _group_starts(self.ids)


def _products(qm: np.ndarray, pm: np.ndarray, q_lens: np.ndarray, p_lens: np.ndarray) -> np.ndarray:
    """Dot products over the shorter length of each pair.

    Padding with zeros gives just that, except for rows with infinite values,
    which are multiplied again without their padding.
    """
    qm, pm = qm.astype(np.float64, copy=False), pm.astype(np.float64, copy=False)
    with np.errstate(invalid="ignore"):
        s = qm @ pm.T
        for i in np.flatnonzero(np.isinf(qm).any(axis=1)):
            for n in np.unique(p_lens):
                short = min(n, q_lens[i])
                s[i, p_lens == n] = pm[p_lens == n, :short] @ qm[i, :short]
        for j in np.flatnonzero(np.isinf(pm).any(axis=1)):
            for n in np.unique(q_lens):
                short = min(n, p_lens[j])
                s[q_lens == n, j] = qm[q_lens == n, :short] @ pm[j, :short]
    return s


def _score_chunks(q: _Side, p: _Side, mode: str, k, q_chunk: int, p_chunk: int):
    """Per query id and page id, the best score, filtered by mode; one triple of arrays per chunk."""
    if len(q.ids) == 0 or len(p.ids) == 0:
        return
    width = max(q.mat.shape[1], p.mat.shape[1])
    qm, pm = _pad(q.mat, width), _pad(p.mat, width)
    qb = _bounds(q.starts, len(q.ids), q_chunk)
    pb = _bounds(p.starts, len(p.ids), p_chunk)
    for a, b in zip(pb[:-1], pb[1:]):
        p_loc = p.starts[(p.starts >= a) & (p.starts < b)] - a
        ud = p.ids[a:b][p_loc]
        for c, d in zip(qb[:-1], qb[1:]):
            s = _products(qm[c:d], pm[a:b], q.lens[c:d], p.lens[a:b]).astype(np.float32)
            invalid = (q.bad[c:d, None] < p.lens[None, a:b]) | (p.bad[None, a:b] < q.lens[c:d, None])
            if invalid.any():
                s[invalid] = np.nan
            q_loc = q.starts[(q.starts >= c) & (q.starts < d)] - c
            s = np.fmax.reduceat(np.fmax.reduceat(s, p_loc, axis=1), q_loc, axis=0)
            uq = q.ids[c:d][q_loc]
            if mode == "top_k":
                r, cc = _local_top_k(s, k)
            else:
                r, cc = np.nonzero(~np.isnan(s))
            if len(r):
                yield uq[r], ud[cc], s[r, cc]


def _score(q: _Side, p: _Side, mode: str, k, q_chunk: int, p_chunk: int):
    """All chunks of :func:`_score_chunks` concatenated."""
    parts = list(_score_chunks(q, p, mode, k, q_chunk, p_chunk))
    if not parts:
        return np.array([], dtype=object), np.array([], dtype=object), np.array([], dtype=np.float32)
    return tuple(np.concatenate([part[i] for part in parts]) for i in range(3))


def _reduce_top_k(qs, ds, ss, k: int) -> pd.DataFrame:
    """Best score per pair, then each query's best k pairs, ties by doc id."""
    df = pd.DataFrame({"query_id": qs, "doc_id": ds, "similarity": ss.astype(np.float32)})
    if df.empty:
        return df
    df = df.groupby(["query_id", "doc_id"], sort=False, as_index=False)["similarity"].max()
    df = df.sort_values(["query_id", "similarity", "doc_id"], ascending=[True, False, True], kind="stable")
    return df.groupby("query_id", sort=False).head(k)


def _table(qs, ds, ss) -> pa.Table:
    return pa.table(
        {
            "query_id": pa.array(list(qs), pa.string()),
            "doc_id": pa.array(list(ds), pa.string()),
            "similarity": pa.array(np.asarray(ss, dtype=np.float32), pa.float32()),
        }
    )


# Streams of pages ---------------------------------------------------------------------------


class VectorScorer:
    """Scores pages against the queries of a table with ``id`` and ``embedding``.

    ``ids`` are the distinct query ids. A call takes a batch of pages and yields
    page ids with the scores of all queries, few pages at a time; NaN is no score.
    """

    def __init__(self, queries: pa.Table, pairs: int):
        self.side = _Side(queries.column("id"), queries.column("embedding"), _width(queries.column("embedding")))
        self.ids = pa.array(self.side.ids[self.side.starts], pa.string())
        self.step = max(1, pairs // max(1, len(self.side.ids)))

    def __call__(self, pages: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        q, p = self.side, _Side(pages.column("id"), pages.column("embedding"), _width(pages.column("embedding")))
        width = max(q.mat.shape[1], p.mat.shape[1])
        qm, pm = _pad(q.mat, width), _pad(p.mat, width)
        for a in range(0, len(p.ids), self.step):
            ids, lens, bad = (x[a : a + self.step] for x in (p.ids, p.lens, p.bad))
            these = pm[a : a + self.step].astype(np.float64)
            s = np.empty((len(q.ids), len(ids)), np.float32)
            for c in range(0, len(q.ids), _VECTORS):
                s[c : c + _VECTORS] = _products(qm[c : c + _VECTORS], these, q.lens[c : c + _VECTORS], lens)
            if min(q.bad.min(), bad.min()) < _NO_BAD:
                s[(q.bad[:, None] < lens) | (bad < q.lens[:, None])] = np.nan
            starts = _group_starts(ids)
            if len(starts) < len(ids):
                s = np.fmax.reduceat(s, starts, axis=1)
            if len(q.starts) < len(q.ids):
                s = np.fmax.reduceat(s, q.starts, axis=0)
            yield ids[starts], s


class _AllPairs:
    """Passes every scored pair on."""

    def __init__(self, queries: pa.Array):
        self.queries = queries

    def add(self, ids: np.ndarray, s: np.ndarray) -> Iterator[pa.RecordBatch]:
        page, query = np.nonzero(~np.isnan(s.T))
        columns = [self.queries.take(pa.array(query)), pa.array(ids, pa.string()).take(pa.array(page)), pa.array(s[query, page])]
        whole = pa.RecordBatch.from_arrays(columns, names=_OUT_NAMES)
        yield from (whole.slice(i, _OUT_ROWS) for i in range(0, len(page), _OUT_ROWS))

    def end(self) -> Iterator[pa.RecordBatch]:
        return iter(())


class _BestPages:
    """Keeps every query's best ``k`` pages, as numbers. Pages come in the order of their ids, so earlier ones win ties."""

    def __init__(self, queries: pa.Array, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries), k), -np.inf, np.float32)  # best first
        self.pages = np.full((len(queries), k), -1, np.int64)
        self.ids: list[str] = []
        self.most_ids = 1 << 20

    def add(self, ids: np.ndarray, s: np.ndarray) -> Iterator[pa.RecordBatch]:
        first = len(self.ids)
        self.ids.extend(ids)
        rows = max(1, _SCORES // len(ids))
        for a in range(0, len(s), rows):
            some = s[a : a + rows]
            better = some > self.scores[a : a + rows, -1:]
            free = self.pages[a : a + rows, -1] < 0
            better[free] = ~np.isnan(some[free])
            row, column = np.nonzero(better)
            if len(row) > self.k * len(some):
                row, column = _local_top_k(np.where(better, some, np.nan), self.k)
            if len(row):
                self._merge(a + row, some[row, column], first + column)
        if len(self.ids) > self.most_ids:
            self._forget()
        return iter(())

    def _merge(self, row: np.ndarray, score: np.ndarray, page: np.ndarray) -> None:
        changed = np.unique(row)
        held, at = np.nonzero(self.pages[changed] >= 0)
        held = changed[held]
        row, score, page = (np.concatenate(x) for x in ((held, row), (self.scores[held, at], score), (self.pages[held, at], page)))
        order = np.lexsort((page, -score, row))
        row, score, page = row[order], score[order], page[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        self.scores[changed], self.pages[changed] = -np.inf, -1
        row, score, page, rank = (x[rank < self.k] for x in (row, score, page, rank))
        self.scores[row, rank], self.pages[row, rank] = score, page

    def _forget(self) -> None:
        """Drop the ids of pages that no query holds any more."""
        used = np.unique(self.pages[self.pages >= 0])
        self.pages = np.where(self.pages >= 0, np.searchsorted(used, self.pages), -1)
        self.ids = [self.ids[i] for i in used]
        self.most_ids = max(1 << 20, 2 * len(self.ids))

    def end(self) -> Iterator[pa.RecordBatch]:
        ids = pa.array(self.ids, pa.string())
        row, rank = np.nonzero(self.pages >= 0)
        for i in range(0, len(row), _OUT_ROWS):
            r, at = row[i : i + _OUT_ROWS], rank[i : i + _OUT_ROWS]
            columns = [self.queries.take(pa.array(r)), ids.take(pa.array(self.pages[r, at])), pa.array(self.scores[r, at])]
            yield pa.RecordBatch.from_arrays(columns, names=_OUT_NAMES)


def _answers(score, batches: Iterable[pa.RecordBatch], k: int | None) -> Iterator[pa.RecordBatch]:
    """What ``score`` finds for pages sorted by id; a page may go on in the next batch."""
    if len(score.ids) == 0:
        return
    kept = _AllPairs(score.ids) if k is None else _BestPages(score.ids, k)
    last = None
    for batch in batches:
        for ids, s in score(batch):
            if last and last[0][0] == ids[0]:
                s[:, 0] = np.fmax(s[:, 0], last[1][:, 0])
            elif last:
                yield from kept.add(*last)
            last = ids[-1:], s[:, -1:].copy()
            if len(ids) > 1:
                yield from kept.add(ids[:-1], s[:, :-1])
    if last:
        yield from kept.add(*last)
    yield from kept.end()


def stream_scores(
    queries: DataFrame, pages: DataFrame, scorer: Callable[[pa.Table], object], k: int | None, query_bytes: int, sizes: BlockSizes = BlockSizes()
) -> DataFrame:
    """Score all queries against all pages: ``query_id, doc_id, similarity``.

    Without ``k`` every scored pair comes once; with it, candidates that hold each
    query's best ``k`` pages, for :func:`merge_top_k`. ``scorer`` makes an object
    like :class:`VectorScorer` from a table of queries; both frames have ``id``.
    ``query_bytes`` is what all queries take in a task's memory.
    """
    ship_package()
    context = queries.sparkSession.sparkContext
    cores = max(8, context.defaultParallelism)
    if sizes.strategy == "broadcast" or sizes.strategy == "auto" and query_bytes <= sizes.broadcast_bytes:
        if query_bytes > sizes.broadcast_bytes:
            raise ValueError("query side exceeds the broadcast bound")
        shared = context.broadcast(queries.toArrow())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _answers(scorer(shared.value), batches, k)

        # A pair that leaves its task for good needs all vectors of its page there.
        dealt = pages.repartition(4 * cores, "id") if k is None else pages.coalesce(sizes.scoring_tasks or cores)
        return dealt.sortWithinPartitions("id").mapInArrow(run, _OUT_SCHEMA)

    blocks = max(1, math.ceil(query_bytes / sizes.query_block_bytes))
    shares = sizes.min_page_blocks or math.ceil(cores / blocks)
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    held = queries.withColumn("passes", F.lit(0)).withColumn("task", F.explode(F.sequence(part(blocks) * shares, part(blocks) * shares + shares - 1)))
    passing = pages.withColumn("passes", F.lit(1)).withColumn("task", F.explode(F.sequence(part(shares), part(shares) + (blocks - 1) * shares, F.lit(shares))))
    both = held.unionByName(passing, allowMissingColumns=True).repartitionById(blocks * shares, "task").sortWithinPartitions("passes", "id")

    def run_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []

        def rest() -> Iterator[pa.RecordBatch]:
            for rb in batches:
                end = int(np.searchsorted(rb.column("passes").to_numpy(), 1))
                if end:
                    block.append(rb.slice(0, end))
                if end < rb.num_rows:
                    yield rb.slice(end)

        stream = rest()
        first = next(stream, None)
        if first is not None and block:
            score = scorer(pa.Table.from_batches(block))
            block.clear()
            yield from _answers(score, chain([first], stream), k)

    return both.mapInArrow(run_block, _OUT_SCHEMA)


# Strategies ----------------------------------------------------------------------------------


def _side_stats(df: DataFrame) -> tuple[int, int]:
    r = df.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("w")).first()
    return int(r["n"] or 0), max(1, int(r["w"] or 0))


def _block_scores(
    queries: DataFrame, pages: DataFrame, mode: str, k, sizes: BlockSizes, key: str,
    nq: int, wq: int, npg: int, wp: int, n_keys: int | None = None,
) -> DataFrame:
    spark = queries.sparkSession
    min_pb = sizes.min_page_blocks
    if min_pb is None:
        min_pb = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = max(1, n_keys if n_keys is not None else pages.select(key).distinct().count())
    qb = max(1, math.ceil(nq * wq * 4 / sizes.query_block_bytes))
    # Enough page blocks for the task slots, but none much smaller than a scoring chunk.
    per_key = max(1, npg // keys)
    pb = max(min(min_pb, math.ceil(per_key / sizes.page_chunk)), math.ceil(npg * wp * 4 / sizes.page_block_bytes / keys), 1)
    if mode == "all":
        # A co-grouped block pair returns its rows in one table, so bound the pairs it can emit.
        pb = max(pb, math.ceil((nq / qb) * per_key / sizes.max_pairs_per_block))
    # Block keys must have the same types on both sides, or co-grouping pairs the wrong groups.
    q = queries.withColumn("qblock", F.pmod(F.xxhash64("id", "embedding"), F.lit(qb)).cast("int")).withColumn(
        "pblock", F.explode(F.sequence(F.lit(0), F.lit(pb - 1)).cast("array<int>"))
    )
    p = pages.withColumn("pblock", F.pmod(F.xxhash64("id", "embedding"), F.lit(pb)).cast("int")).withColumn(
        "qblock", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)).cast("array<int>"))
    )
    q = q.withColumn(key, F.col(key).cast("int"))
    p = p.withColumn(key, F.col(key).cast("int"))
    group = [key, "qblock", "pblock"]
    q_chunk, p_chunk = sizes.query_chunk, sizes.page_chunk

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return _table([], [], [])
        width = _width(left.column("embedding"), right.column("embedding"))
        qs, ds, ss = _score(
            _Side(left.column("id"), left.column("embedding"), width),
            _Side(right.column("id"), right.column("embedding"), width),
            mode, k, q_chunk, p_chunk,
        )
        return _table(qs, ds, ss)

    cols = ["id", "embedding", *group]
    scored = q.select(*cols).groupBy(*group).cogroup(p.select(*cols).groupBy(*group)).applyInArrow(run, schema=_OUT_SCHEMA)
    if mode == "top_k":
        scored = scored.mapInArrow(_partition_top_k(k), _OUT_SCHEMA)
    return scored


_REDUCE_ROWS = 1 << 21


def _partition_top_k(k: int):
    """Each query's best k over a whole partition, reduced as batches arrive.

    The buffer is reduced whenever it doubles past its last reduced size (and
    a floor), so memory stays near ``queries x k`` however many batches come.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pd.DataFrame] = []
        held_rows, limit = 0, _REDUCE_ROWS
        for b in batches:
            held.append(b.to_pandas())
            held_rows += b.num_rows
            if held_rows > limit:
                cat = pd.concat(held)
                cat = _reduce_top_k(cat.query_id.values, cat.doc_id.values, cat.similarity.values.astype(np.float32), k)
                held, held_rows = [cat], len(cat)
                limit = max(_REDUCE_ROWS, 2 * held_rows)
        if not held:
            return
        cat = pd.concat(held)
        cat = _reduce_top_k(cat.query_id.values, cat.doc_id.values, cat.similarity.values.astype(np.float32), k)
        if len(cat):
            yield from _table(cat.query_id.values, cat.doc_id.values, cat.similarity.values).to_batches()

    return run


def all_pair_scores(queries: DataFrame, pages: DataFrame, sizes: BlockSizes = BlockSizes()) -> DataFrame:
    """Every scored pair of distinct query and page vectors, one row per id pair."""
    return block_scores(queries, pages, "all", sizes=sizes)


def block_scores(
    queries: DataFrame,
    pages: DataFrame,
    mode: str = "all",
    k: int | None = None,
    sizes: BlockSizes = BlockSizes(),
    key: str | None = None,
    n_keys: int | None = None,
    stats: tuple[int, int, int, int] | None = None,
) -> DataFrame:
    """Score distinct ``(id, embedding)`` queries against pages.

    ``mode`` is ``all`` (every scored pair) or ``top_k`` (candidates holding each
    query's global top ``k``, to be merged by :func:`merge_top_k`). With ``key``
    both frames carry that column and only pairs sharing a key value are scored,
    in co-grouped blocks sized with ``n_keys`` (counted when not given).
    ``stats`` gives upper bounds ``(query rows, query width, page rows, page
    width)`` when the caller knows them, saving the counting jobs.
    Returns ``query_id, doc_id, similarity``.
    """
    ship_package()
    nq, wq = stats[:2] if stats else _side_stats(queries)
    if key is None:
        pairs = sizes.query_chunk * sizes.page_chunk
        taken = nq * (8 * wq + 12 * (k or 0))
        return stream_scores(queries, pages, lambda table: VectorScorer(table, pairs), k if mode == "top_k" else None, taken, sizes)
    npg, wp = stats[2:] if stats else _side_stats(pages)
    return _block_scores(queries, pages, mode, k, sizes, key, nq, wq, npg, wp, n_keys)


def best_per_pair(scores: DataFrame) -> DataFrame:
    """Highest score per ``(query_id, doc_id)`` over blocks."""
    return scores.groupBy("query_id", "doc_id").agg(F.max("similarity").alias("similarity"))


def merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Global top ``k`` per query from local candidates; ranks from 1, ties by ``doc_id``.

    One shuffle by ``query_id`` serves both the per-pair maximum and the window.
    """
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("doc_id"))
    return (
        best_per_pair(candidates.repartition("query_id"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("query_id", "doc_id", "similarity", "rank")
    )
