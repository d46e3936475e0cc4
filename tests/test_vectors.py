"""Vector expressions and the blocked exact scorer against brute force."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pagelens.functions import vectors as V
from pagelens.operators import retrieval as R
from pagelens.operators import scoring as S
from pagelens.operators.scoring import BlockSizes

SCHEMA_PAIR = "a array<float>, b array<float>"


def test_dot_rules(spark):
    df = spark.createDataFrame(
        [(None, [1.0]), ([], [1.0]), ([1.0, 2.0], [3.0]), ([float("nan")], [1.0]), ([1.0, None], [1.0, 1.0])], SCHEMA_PAIR
    )
    assert [r[0] for r in df.select(V.dot("a", "b")).collect()] == [0.0, 0.0, 3.0, None, None]


def test_l2_normalize(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],), (None,), ([],)], "a array<float>")
    out = [r[0] for r in df.select(V.l2_normalize("a")).collect()]
    assert out[0] == pytest.approx([0.6, 0.8])
    assert out[1] == [0.0, 0.0]
    assert out[2] is None
    assert out[3] == []


def test_masked_mean(spark):
    df = spark.createDataFrame(
        [([[1.0, 2.0], [3.0, 4.0], [9.0, 9.0]], [1, 1, 0]), ([[1.0, 2.0]], [0])], "t array<array<float>>, m array<int>"
    )
    out = [r[0] for r in df.select(V.masked_mean("t", "m")).collect()]
    assert out == [[2.0, 3.0], [0.0, 0.0]]


def _py_score(q, p):
    if q is None or p is None or len(q) == 0 or len(p) == 0:
        return 0.0
    n = min(len(q), len(p))
    s = 0.0
    for i in range(n):
        if q[i] is None or p[i] is None:
            return None
        s += float(q[i]) * float(p[i])
    if math.isnan(s):
        return None
    return float(np.float32(s))


def _brute_top_k(qs, ps, k):
    best = {}
    for qid, qv in qs:
        for did, pv in ps:
            s = _py_score(qv, pv)
            if s is None:
                continue
            key = (qid, did)
            best[key] = max(best.get(key, -math.inf), s)
    by_q = {}
    for (qid, did), s in best.items():
        by_q.setdefault(qid, []).append((-s, did))
    out = set()
    for qid, lst in by_q.items():
        for rank, (neg, did) in enumerate(sorted(lst)[:k], start=1):
            out.add((qid, did, rank, -neg))
    return out, best


def _random_vectors(rng, n, prefix, dim=6):
    rows = []
    for i in range(n):
        kind = rng.random()
        if kind < 0.05:
            v = None
        elif kind < 0.08:
            v = []
        elif kind < 0.11:
            v = [rng.choice([0.5, -0.5])] * (dim // 2)
        elif kind < 0.14:
            v = [rng.uniform(-1, 1) for _ in range(dim)]
            v[rng.randrange(dim)] = float("nan")
        else:
            v = [round(rng.uniform(-1, 1), 1) for _ in range(dim)]
        rows.append((f"{prefix}{rng.randrange(n)}", v))
    rows += rows[: n // 10]
    return rows


@pytest.mark.parametrize(
    "sizes",
    [
        BlockSizes(),
        BlockSizes(strategy="blocks"),
        BlockSizes(strategy="blocks", query_block_bytes=64, page_block_bytes=160, query_chunk=3, page_chunk=5),
        BlockSizes(strategy="broadcast", query_chunk=2, page_chunk=3),
        BlockSizes(strategy="broadcast", scoring_tasks=1),
    ],
)
def test_top_k_matches_brute_force(spark, sizes):
    rng = random.Random(7)
    qs = _random_vectors(rng, 25, "q")
    ps = _random_vectors(rng, 80, "d")
    qdf = spark.createDataFrame(qs, "query_id string, embedding array<float>")
    pdf = spark.createDataFrame(ps, "doc_id string, embedding array<float>")
    expect, best = _brute_top_k(qs, ps, 4)
    got = {(r.query_id, r.doc_id, r["rank"], r.similarity) for r in R.top_k_pages(qdf, pdf, 4, sizes).collect()}
    assert {g[:3] for g in got} == {e[:3] for e in expect}
    for g in got:
        assert g[3] == pytest.approx(best[(g[0], g[1])], rel=1e-6)
    pairs = {(r.query_id, r.doc_id): r.similarity for r in R.score_all_pairs(qdf, pdf, sizes).collect()}
    assert pairs.keys() == best.keys()


def test_duplicate_pairs_matches_brute_force(spark):
    rng = random.Random(3)
    base = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(15)]
    rows = []
    for i, b in enumerate(base):
        n = math.sqrt(sum(x * x for x in b))
        rows.append((f"d{i:02d}", [x / n for x in b]))
        if i % 3 == 0:
            rows.append((f"e{i:02d}", [x / n + 0.01 for x in b]))
    pdf = spark.createDataFrame(rows, "doc_id string, embedding array<float>")
    got = {(r.doc_a, r.doc_b) for r in R.duplicate_page_pairs(pdf, 0.95, BlockSizes(strategy="blocks", query_block_bytes=64, page_block_bytes=64)).collect()}
    want = set()
    f32 = [(i, np.array(v, dtype=np.float32)) for i, v in rows]
    for a, va in f32:
        for b, vb in f32:
            if a < b and float(np.float32(sum(float(x) * float(y) for x, y in zip(va, vb)))) >= 0.95:
                want.add((a, b))
    assert got == want


def test_top_k_with_small_arrow_batches(spark):
    rng = random.Random(5)
    qs = _random_vectors(rng, 12, "q")
    ps = _random_vectors(rng, 90, "d")
    qdf = spark.createDataFrame(qs, "query_id string, embedding array<float>")
    pdf = spark.createDataFrame(ps, "doc_id string, embedding array<float>").repartition(3)
    expect, _ = _brute_top_k(qs, ps, 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r.query_id, r.doc_id, r["rank"]) for r in R.top_k_pages(qdf, pdf, 3).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {e[:3] for e in expect}


@pytest.mark.parametrize("strategy", ["broadcast", "blocks"])
def test_empty_sides(spark, strategy):
    schema_q, schema_p = "query_id string, embedding array<float>", "doc_id string, embedding array<float>"
    some_q = spark.createDataFrame([("q", [1.0])], schema_q)
    some_p = spark.createDataFrame([("d", [1.0])], schema_p)
    none_q = spark.createDataFrame([], schema_q)
    none_p = spark.createDataFrame([], schema_p)
    sizes = BlockSizes(strategy=strategy)
    assert R.top_k_pages(none_q, some_p, 3, sizes).count() == 0
    assert R.top_k_pages(some_q, none_p, 3, sizes).count() == 0
    assert R.score_all_pairs(some_q, some_p.where("doc_id = 'x'"), sizes).count() == 0
    assert [tuple(r) for r in R.top_k_pages(some_q, some_p, 3, sizes).collect()] == [("q", "d", 1.0, 1)]


def test_partition_top_k_reduces_incrementally(monkeypatch):
    import pyarrow as pa

    import pagelens.operators.scoring as SC

    monkeypatch.setattr(SC, "_REDUCE_ROWS", 5)
    rng = np.random.default_rng(1)
    rows = [(f"q{rng.integers(3)}", f"d{rng.integers(40):02d}", float(np.float32(rng.integers(10) / 10))) for _ in range(300)]
    batches = [SC._table(*zip(*rows[i : i + 17])).to_batches()[0] for i in range(0, 300, 17)]
    out = pa.Table.from_batches(list(SC._partition_top_k(4)(iter(batches)))).to_pylist()
    best = {}
    for q, d, s in rows:
        best[(q, d)] = max(best.get((q, d), -1.0), s)
    want = set()
    for q in {r[0] for r in rows}:
        for neg, d in sorted((-s, d) for (qq, d), s in best.items() if qq == q)[:4]:
            want.add((q, d, round(-neg, 6)))
    assert {(r["query_id"], r["doc_id"], round(r["similarity"], 6)) for r in out} == want


def test_all_pairs_with_small_pair_budget(spark):
    rng = random.Random(9)
    qs = _random_vectors(rng, 20, "q")
    ps = _random_vectors(rng, 60, "d")
    qdf = spark.createDataFrame(qs, "query_id string, embedding array<float>")
    pdf = spark.createDataFrame(ps, "doc_id string, embedding array<float>")
    _, best = _brute_top_k(qs, ps, 1)
    sizes = BlockSizes(strategy="blocks", max_pairs_per_block=50)
    got = {(r.query_id, r.doc_id): r.similarity for r in R.score_all_pairs(qdf, pdf, sizes).collect()}
    assert got.keys() == best.keys()


def test_scored_pairs_are_not_shuffled(spark):
    """Also not where a page has several vectors; only pages themselves move."""
    pages = spark.createDataFrame([("a", [1.0]), ("a", [3.0]), ("b", [2.0])], "doc_id string, embedding array<float>")
    queries = spark.createDataFrame([("q", [1.0])], "query_id string, embedding array<float>")
    scores = R.score_all_pairs(queries, pages)
    assert {tuple(r) for r in scores.collect()} == {("q", "a", 3.0), ("q", "b", 2.0)}
    assert "hashpartitioning(query_id" not in scores._jdf.queryExecution().toString()


def test_memory_of_scoring_hardly_grows_with_the_queries():
    def vectors(n):
        values = np.random.default_rng(n).standard_normal((n, 64)).astype(np.float32)
        return pa.table({"id": [f"{i:06d}" for i in range(n)], "embedding": pa.array(list(values), pa.list_(pa.float32()))})

    queries, pages = vectors(20_000), vectors(1_000).to_batches()
    tracemalloc.start()
    try:
        found = sum(rb.num_rows for rb in S._answers(S.VectorScorer(queries, 1 << 22), pages, 10))
        assert found == 200_000
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()
