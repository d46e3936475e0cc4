"""Approximate and iterative operators against exact computations."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagelens.operators import clustering as K
from pagelens.operators import layout as L
from pagelens.operators import retrieval as R
from pagelens.operators import vectors as VQ

PAGE_SCHEMA = (
    "id bigint, image struct<path:string,bytes:binary>, "
    "annotations array<struct<bbox:array<double>,category_id:int,area:double,iscrowd:int>>"
)


def test_area_quantiles_rank_error(spark):
    rng = random.Random(2)
    rows = []
    for pid in range(60):
        regs = [(None, rng.choice([1, 2, None]), rng.choice([None, rng.uniform(0, 1000)]), 0) for _ in range(30)]
        rows.append((pid, ("p", None), regs))
    rows += rows[:20]  # re-ingested copies must not count twice
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = {r.category_id: r for r in L.area_quantiles(pages).collect()}
    for cat in (1, 2):
        vals = sorted(a for _, _, regs in rows[:60] for (_, c, a, _) in regs if c == cat and a is not None)
        n = len(vals)
        assert got[cat].regions == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def _lloyd(ids, x, k, rounds):
    order = np.argsort(ids)
    c = x[order[:k]].copy()
    prev = None
    for _ in range(rounds):
        a = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(2), axis=1)
        if prev is not None and (a == prev).all():
            break
        for j in range(k):
            if (a == j).any():
                c[j] = x[a == j].mean(0)
        prev = a
    return a


def test_kmeans_matches_lloyd(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 8))
    x = np.vstack([centres[i % 5] + 0.3 * rng.normal(size=8) for i in range(300)])
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    ids = np.array([f"d{i:04d}" for i in range(300)])
    rows = [(i, v.astype(np.float32).tolist()) for i, v in zip(ids, x)]
    rows += [("bad", None), ("zero", [0.0] * 8), ("nan", [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "doc_id string, embedding array<float>")
    got = {r.doc_id: r.cluster for r in K.cluster_page_vectors(df, k=5, max_rounds=20).collect()}
    want = _lloyd(ids, x.astype(np.float32).astype(np.float64), 5, 20)
    assert set(got) == set(ids)
    agree = np.mean([got[i] == w for i, w in zip(ids, want)])
    assert agree >= 0.99


def test_approx_top_k_recall_and_exact_scores(spark, sf001):
    qv = spark.read.parquet(f"{sf001}/query_vectors.parquet")
    pv = spark.read.parquet(f"{sf001}/page_vectors.parquet")
    exact = R.top_k_pages(qv, pv, 10).collect()
    approx = K.approx_top_k_pages(qv, pv, 10).collect()
    ex, ap = {}, {}
    for r in exact:
        ex.setdefault(r.query_id, {})[r.doc_id] = r.similarity
    for r in approx:
        ap.setdefault(r.query_id, {})[r.doc_id] = r.similarity
        assert r.similarity == pytest.approx(ex.get(r.query_id, {}).get(r.doc_id, r.similarity))
    recall = np.mean([len(set(ex[q]) & set(ap.get(q, {}))) / len(ex[q]) for q in ex])
    assert recall >= 0.9
    for q, docs in ap.items():
        assert len(docs) == min(10, len(ex[q]))


def test_validate_vectors_first_failure(spark):
    rows = [
        ("a", "m", [0.6, 0.8]),
        ("b", "m", None),
        ("c", "m", []),
        ("d", "m", [1.0]),
        ("e", "m", [float("nan"), 0.0]),
        ("f", "m", [0.0, 0.0]),
        ("g", "m", [3.0, 4.0]),
        ("h", "m", [0.0, 1.0]),
    ]
    df = spark.createDataFrame(rows, "doc_id string, model string, embedding array<float>")
    got = {r.doc_id: (r.length, r.reason) for r in VQ.check_vectors(df).collect()}
    assert got == {
        "a": (2, None), "b": (None, "null"), "c": (0, "empty"), "d": (1, "wrong_dimension"),
        "e": (2, "non_finite"), "f": (2, "zero_norm"), "g": (2, "not_unit"), "h": (2, None),
    }


def test_approx_distinct_within_bound(spark):
    df = spark.range(0, 20000).select((F.col("id") % 7919).cast("string").alias("x"))
    got = VQ.approx_distinct_ids({"x": df}).first().approx_distinct
    assert abs(got - 7919) <= 0.05 * 7919
    assert math.isfinite(got)


def test_small_lists_near_a_query_still_fill_the_answer(spark):
    # One far list holds nearly all pages; the lists near the query hold one page each.
    rng = np.random.default_rng(2)
    far = [(f"f{i}", "m", [1.0, *(rng.normal(size=2) * 0.001).tolist()]) for i in range(300)]
    near = [(f"n{i}", "m", [-0.2, float(np.cos(i)), float(np.sin(i))]) for i in range(9)]
    schema = "doc_id string, model string, embedding array<float>"
    pages = spark.createDataFrame(far + near, schema)
    queries = spark.createDataFrame([("q", "m", [-0.5, 0.8, 0.1])], schema.replace("doc_id", "query_id"))
    assert K.approx_top_k_pages(queries, pages, k=10, n_lists=10, n_probe=2).count() == 10
