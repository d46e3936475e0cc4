"""K-means over page vectors and an inverted-file approximate top k.

Each k-means round is one distributed pass over the cached vectors: tasks
assign their rows to the nearest centre and emit per-cluster sums, which
Spark aggregates to ``k`` rows. Only the ``k x d`` centres travel to the
tasks and back, a size fixed by ``k`` and the dimension, never by the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens._workers import ship_package
from pagelens.functions import vectors as V
from pagelens.operators.retrieval import page_vectors, query_vectors
from pagelens.operators.scoring import BlockSizes, block_scores, merge_top_k, padded

ROW_CHUNK = 512
ROWS_PER_PARTITION = 65536


def single_vector_pages(pages: DataFrame) -> DataFrame:
    """``(doc_id, embedding)`` for pages with exactly one distinct valid vector."""
    v = pages.select("doc_id", "embedding").distinct().where(V.is_valid("embedding"))
    g = v.groupBy("doc_id").agg(F.count("*").alias("n"), F.first("embedding").alias("embedding"))
    return g.where(F.col("n") == 1).select("doc_id", "embedding")


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre by squared Euclidean distance; ties to the lower index.

    Small centre sets use exact differences; large ones use the expansion
    ``|x|^2 - 2 x.c + |c|^2`` so memory stays bounded.
    """
    out = np.empty(len(x), dtype=np.int64)
    k, d = centres.shape
    if k * d <= 1 << 16:
        for a in range(0, len(x), ROW_CHUNK):
            diff = x[a : a + ROW_CHUNK, None, :] - centres[None, :, :]
            out[a : a + ROW_CHUNK] = np.argmin((diff * diff).sum(axis=2), axis=1)
        return out
    c2 = (centres * centres).sum(axis=1)
    for a in range(0, len(x), ROW_CHUNK):
        xs = x[a : a + ROW_CHUNK]
        dist = (xs * xs).sum(axis=1)[:, None] - 2.0 * (xs @ centres.T) + c2[None, :]
        out[a : a + ROW_CHUNK] = np.argmin(dist, axis=1)
    return out


def _round_pass(data: DataFrame, centres: np.ndarray, previous: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, int]:
    k, width = centres.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width))
        counts = np.zeros(k, dtype=np.int64)
        changed = 0
        for rb in batches:
            x = padded(rb.column("embedding"), width)
            a = nearest(x, centres)
            np.add.at(sums, a, x)
            counts += np.bincount(a, minlength=k)
            if previous is not None:
                changed += int((nearest(x, previous) != a).sum())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(k), pa.int32()),
                pa.array(counts, pa.int64()),
                pa.array(sums.tolist(), pa.list_(pa.float64())),
                pa.array(np.full(k, changed), pa.int64()),
            ],
            names=["cluster", "n", "s", "changed"],
        )

    partial = data.mapInArrow(run, "cluster int, n bigint, s array<double>, changed bigint")
    # Each task sends k rows; per cluster the vectors of all tasks are summed in Spark.
    zero = F.array_repeat(F.lit(0.0), width)
    agg = partial.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.sum("changed").alias("changed"), F.collect_list("s").alias("ss")
    ).select(
        "cluster", "n", "changed", F.aggregate("ss", zero, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b)).alias("s")
    )
    s = np.zeros((k, width))
    n = np.zeros(k, dtype=np.int64)
    moved = 0
    for r in agg.collect():
        s[r["cluster"]] = r["s"]
        n[r["cluster"]] = r["n"]
        if r["cluster"] == 0:
            moved = int(r["changed"])
    new = centres.copy()
    nz = n > 0
    new[nz] = s[nz] / n[nz, None]
    return new, n, int(moved)


def fit_kmeans(vectors: DataFrame, k: int = 60, max_rounds: int = 20) -> np.ndarray:
    """Lloyd's k-means from the first ``k`` rows by ``doc_id``; returns the centres.

    Stops when a round changes no assignment, or after ``max_rounds``. An
    empty cluster keeps its centre.
    """
    ship_package()
    # The vectors are read once per round, so they are cached in partitions of
    # a bounded row count, however they were partitioned upstream: merged
    # without a shuffle when too small, spread by one when too large.
    data = vectors.select("doc_id", "embedding").persist()
    n_rows = data.count()
    target = max(1, math.ceil(n_rows / ROWS_PER_PARTITION))
    current = data.rdd.getNumPartitions()
    if current > 2 * target or current * 2 < target:
        resized = (data.coalesce(target) if current > target else data.repartition(target)).persist()
        resized.count()
        data.unpersist()
        data = resized
    try:
        width = data.agg(F.max(F.size("embedding")).alias("w")).first()["w"] or 0
        init = data.orderBy("doc_id").limit(k).collect()
        centres = np.zeros((len(init), width))
        for i, r in enumerate(init):
            centres[i, : len(r["embedding"])] = r["embedding"]
        prev = None
        for _ in range(max_rounds):
            new, _, moved = _round_pass(data, centres, prev)
            if prev is not None and moved == 0:
                return centres
            prev, centres = centres, new
        # The last round's assignment came from the centres before its move.
        return prev if prev is not None else centres
    finally:
        data.unpersist()


def assign_clusters(vectors: DataFrame, centres: np.ndarray, id_col: str = "doc_id") -> DataFrame:
    """``(id, embedding, cluster)``: each vector row with its nearest centre."""
    ship_package()
    width = centres.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            x = padded(rb.column("embedding"), width)
            yield pa.RecordBatch.from_arrays(
                [rb.column(id_col), rb.column("embedding"), pa.array(nearest(x, centres).astype(np.int32), pa.int32())],
                names=[id_col, "embedding", "cluster"],
            )

    return vectors.select(id_col, "embedding").mapInArrow(
        run, f"{id_col} string, embedding array<float>, cluster int"
    )


def cluster_page_vectors(pages: DataFrame, k: int = 60, max_rounds: int = 20) -> DataFrame:
    """K-means cluster of every page with exactly one distinct valid vector."""
    v = single_vector_pages(pages)
    centres = fit_kmeans(v, k, max_rounds)
    return assign_clusters(v, centres).select("doc_id", "cluster")


def _probes(queries: DataFrame, centres: np.ndarray, nprobe: int, sizes: np.ndarray, least: int) -> DataFrame:
    """The lists each query is scored against: its nearest ``nprobe``, and more until they hold ``least`` pages."""
    ship_package()
    k, width = centres.shape
    unit = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            x = padded(rb.column("embedding"), width)
            valid = rb.column("valid").to_numpy(zero_copy_only=False)
            scores = x @ unit.T
            order = np.argsort(-scores, axis=1, kind="stable")
            enough = (np.cumsum(sizes[order], axis=1) < least).sum(axis=1) + 1
            ids, cl = [], []
            qid = rb.column("id").to_pylist()
            for i in range(len(qid)):
                picks = order[i, : max(nprobe, enough[i])] if valid[i] else np.arange(k)
                ids.extend([qid[i]] * (len(picks) + 1))
                cl.extend(picks.tolist() + [-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(cl, pa.int32())], names=["id", "cluster"]
            )

    return queries.withColumn("valid", V.is_valid("embedding")).select("id", "embedding", "valid").mapInArrow(
        run, "id string, cluster int"
    )


def approx_top_k_pages(
    queries: DataFrame,
    pages: DataFrame,
    k: int = 10,
    n_lists: int | None = None,
    n_probe: int | None = None,
    train_rounds: int = 5,
    min_candidates: int | None = None,
    max_lists: int = 4096,
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Approximate top ``k`` per query by an inverted file over k-means lists.

    Pages are split into ``n_lists`` lists by their nearest centre (by default
    about the square root of the page count, at most ``max_lists``); each
    query is scored exactly, by the same kernel as the exact search, against
    the pages of its nearest lists only: at least ``n_probe`` lists (default 8)
    and enough lists to hold ``min_candidates`` pages by their real sizes (default ``24 k``).
    Pages without a valid vector sit in a list every query probes, and a
    query without a valid vector probes every list, so their exact scores are
    never missed. Returned similarities are exact scores of returned pairs.
    """
    pv = page_vectors(pages)
    qv = query_vectors(queries)
    train = single_vector_pages(pages)
    valid = pv.where(V.is_valid("embedding"))
    p_stats = pv.agg(
        F.count("*").alias("n"), F.count_if(V.is_valid("embedding")).alias("v"), F.max(F.size("embedding")).alias("w")
    ).first()
    q_stats = qv.agg(
        F.count("*").alias("n"), F.count_if(V.is_valid("embedding")).alias("v"), F.max(F.size("embedding")).alias("w")
    ).first()
    n_valid = int(p_stats["v"] or 0)
    if n_lists is None:
        n_lists = max(1, min(max_lists, math.ceil(math.sqrt(n_valid))))
    min_candidates = 24 * k if min_candidates is None else min_candidates
    n_probe = min(n_lists, 8 if n_probe is None else n_probe)
    centres = fit_kmeans(train, n_lists, train_rounds)
    listed = assign_clusters(valid, centres, "id").unionByName(
        pv.where(~V.is_valid("embedding")).withColumn("cluster", F.lit(-1))
    )
    listed = listed.persist()
    sizes_of = np.zeros(n_lists, np.int64)
    for row in listed.where("cluster >= 0").groupBy("cluster").agg(F.countDistinct("id").alias("n")).collect():
        sizes_of[row["cluster"]] = row["n"]
    probed = qv.join(_probes(qv, centres, n_probe, sizes_of[: len(centres)], min_candidates), "id")
    # A valid query probes n_probe lists plus the shared one, any other query every list.
    q_valid = int(q_stats["v"] or 0)
    stats = (
        q_valid * (min(n_lists, n_probe + math.ceil(min_candidates * n_lists / max(1, n_valid))) + 1) + (int(q_stats["n"] or 0) - q_valid) * (n_lists + 1),
        max(1, int(q_stats["w"] or 0)),
        int(p_stats["n"] or 0),
        max(1, int(p_stats["w"] or 0)),
    )
    cands = block_scores(probed, listed, mode="top_k", k=k, sizes=sizes, key="cluster", n_keys=n_lists + 1, stats=stats)
    return merge_top_k(cands, k)
