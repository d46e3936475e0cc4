"""Precision, recall, reciprocal rank, nDCG, mean and histogram rules."""

import pytest

from pagelens.operators import evaluation as E

RES = "query_id string, doc_id string, similarity float, rank int"
JUD = "query_id string, corpus_id string, score int"


def test_precision_divides_by_hits_and_dedupes_judgements(spark):
    res = spark.createDataFrame(
        [("q1", "a", 0.9, 1), ("q1", "b", 0.8, 2), ("q1", "c", 0.7, 3), ("q2", "a", 0.5, 1)]
        + [("q3", f"d{i}", 1.0 - i / 100, i + 1) for i in range(10)],
        RES,
    )
    jud = spark.createDataFrame(
        [("q1", "b", 1), ("q1", "b", 2), ("q1", "x", None), ("q3", "d0", 1), ("q3", "d0", 1), ("q3", "d0", 0)], JUD
    )
    m = {r.query_id: r.precision_at_10 for r in E.precision_at_k(E.judge_results(res, jud)).collect()}
    assert m == {"q1": pytest.approx(1 / 3), "q2": 0.0, "q3": pytest.approx(0.1)}


def test_mean_precision_lenient(spark):
    df = spark.createDataFrame([("a", "0.1"), ("b", "x"), ("c", None), ("d", "0.3")], "query_id string, precision_at_10 string")
    row = E.mean_precision(df).first()
    assert row.queries == 2 and row.mean_precision_at_10 == pytest.approx(0.2)
    empty = spark.createDataFrame([], "query_id string, precision_at_10 double")
    assert E.mean_precision(empty).first().mean_precision_at_10 is None


def _hist(spark, values):
    df = spark.createDataFrame([(f"q{i}", v) for i, v in enumerate(values)], "query_id string, precision_at_10 double")
    return {r.bin: r["count"] for r in E.precision_histogram(df).collect()}


def test_histogram_bins(spark):
    h = _hist(spark, [0.0] * 89 + [0.1] * 7 + [0.3] * 3 + [0.4])
    assert len(h) == 20 and sum(h.values()) == 100
    assert {b: c for b, c in h.items() if c} == {0: 89, 5: 7, 15: 3, 19: 1}
    h2 = _hist(spark, [0.0, 0.3, 1.0])
    assert {b: c for b, c in h2.items() if c} == {0: 1, 5: 1, 19: 1}
    h3 = _hist(spark, [0.5, 0.5])
    assert sum(h3.values()) == 2 and len(h3) == 20


def test_recall_rr_ndcg(spark):
    res = spark.createDataFrame([("q1", "a", 0.9, 1), ("q1", "b", 0.8, 2), ("q2", "c", 0.5, 1)], RES)
    jud = spark.createDataFrame([("q1", "b", 2), ("q1", "z", 1), ("q2", "c", 0), ("q3", "y", 1)], JUD)
    rec = {r.query_id: (r.relevant_total, r.relevant_retrieved) for r in E.recall_at_k(res, jud).collect()}
    assert rec == {"q1": (2, 1), "q3": (1, 0)}
    rr = {r.query_id: r.reciprocal_rank for r in E.reciprocal_rank(E.judge_results(res, jud)).collect()}
    assert rr == {"q1": 0.5, "q2": 0.0}
    nd = {r.query_id: r for r in E.ndcg_at_k(res, jud).collect()}
    import math

    assert nd["q1"].dcg == pytest.approx(3 / math.log2(3))
    assert nd["q1"].idcg == pytest.approx(3 + 1 / math.log2(3))
    assert set(nd) == {"q1"}
