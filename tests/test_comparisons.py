"""Comparison of searches, and the whole evaluation from images to precision, against direct computations."""

import numpy as np
import pytest
from pyspark import cloudpickle

import doubles
from pagelens.operators.evaluation import compare_precision
from pagelens.plans import jobs as J

cloudpickle.register_pickle_by_value(doubles)


def test_interval_agrees_with_drawing_queries(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 4, 80) / 10
    b = np.clip(a + rng.choice([-0.1, 0, 0, 0.1, 0.2], 80), 0, 1).round(1)
    frame = lambda p, first: spark.createDataFrame([(f"q{i}", float(x)) for i, x in enumerate(p) if i >= first] + [("none", None)], "query_id string, precision_at_10 double")
    same = frame(a + 0.1, 0)
    rows = {(r.method_a, r.method_b): r for r in compare_precision({"a": frame(a, 0), "b": frame(b, 10), "same": same, "empty": same.limit(0)}).collect()}
    r, drawn = rows["a", "b"], (b - a)[10:][rng.integers(0, 70, (40_000, 70))].mean(axis=1)
    assert (r.queries, r.difference) == (70, pytest.approx((b - a)[10:].mean())) and r.mean_a == pytest.approx(a[10:].mean())
    assert 0.015 <= (drawn <= r.low + 1e-9).mean() and (drawn < r.low - 1e-9).mean() <= 0.035
    assert 0.015 <= (drawn >= r.high - 1e-9).mean() and (drawn > r.high + 1e-9).mean() <= 0.035
    assert [rows["a", "same"][c] for c in ("difference", "low", "high")] == pytest.approx([0.1] * 3)
    assert tuple(rows["a", "empty"])[2:] == (0, None, None, None, None, None) and len(rows) == 6


def test_images_to_precision(spark, scratch):
    rng = np.random.default_rng(5)
    words = [f"word{i}" for i in range(12)]
    texts = {f"p{i:02}": " ".join(rng.choice(words, 6)) for i in range(25)}
    queries = {f"q{i}": " ".join(rng.choice(words, 3)) for i in range(6)} | {"blank": " "}
    judged = [(q, p, int(rng.integers(0, 3))) for q in queries for p in rng.choice(list(texts), 8, replace=False)]
    corpus = spark.createDataFrame([(p, (f"400 500\n{t}".encode(), None)) for p, t in texts.items()] + [("none", (None, None))], "id string, image struct<bytes:binary,path:string>")
    run = J.evaluate_end_to_end(
        corpus, spark.createDataFrame(list(queries.items()), "id string, text string"), spark.createDataFrame(judged, "query_id string, corpus_id string, score int"),
        doubles.Decoder(), doubles.recognizer_factory(), doubles.encoder_factory, scratch, k=4,
    )

    def vector(text):
        tokens, _ = doubles.Encoder().encode([text], 128)
        mean = tokens[0].astype(float).mean(axis=0)
        return (mean / np.linalg.norm(mean)).astype(np.float32).astype(float)

    pages, want = {p: vector(t) for p, t in texts.items()}, {}
    for q, text in queries.items():
        if text.strip():
            best = sorted(pages, key=lambda p: (-np.float32(vector(text) @ pages[p]), p))[:4]
            want[q] = sum(any(score > 0 for a, b, score in judged if (a, b) == (q, p)) for p in best) / 4
    assert {r.query_id: r.precision_at_4 for r in run.frame.collect()} == want
    assert run.figures["mean_precision_at_4"] == pytest.approx(np.mean(list(want.values())))
