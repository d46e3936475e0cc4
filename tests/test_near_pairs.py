"""Near pairs against all pairs, and how many are skipped; the vectors are made here."""

import numpy as np
from pyspark.sql import functions as F

from pagelens.operators import near_pairs as NP


def vectors(rng, n, topics, width=24, lengths=(1, 1, 1, 1.7, 0.5)):
    """Vectors around topics, some nearly equal, some longer or shorter than others."""
    centres = rng.normal(size=(topics, width))
    near = centres[rng.integers(0, topics, n)] + rng.normal(size=(n, width)) * rng.choice([0.02, 0.6], (n, 1))
    return near / np.linalg.norm(near, axis=1, keepdims=True) * rng.choice(lengths, (n, 1))


def test_pairs_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(f"p{i % 370:03}", v[: 12 if i % 29 == 0 else 24].tolist()) for i, v in enumerate(vectors(rng, 400, 25))]
    df = spark.createDataFrame(rows, "id string, embedding array<float>").repartition(4).cache()
    x = np.zeros((400, 24))
    for i, (_, v) in enumerate(rows):
        x[i, : len(v)] = np.float32(v)
    for threshold in (0.9, 1.5, -0.2):
        want = {}
        for i, j in zip(*np.nonzero(x @ x.T >= threshold)):
            a, b = rows[i][0], rows[j][0]
            if a < b:
                want[a, b] = max(want.get((a, b), -9), float(np.float32(x[i] @ x[j])))
        got = {(r.query_id, r.doc_id): r.similarity for r in NP.near_pairs(df, threshold, part_rows=20).collect()}
        assert got.keys() == want.keys() and all(abs(got[p] - want[p]) < 1e-6 for p in want)
    assert NP.near_pairs(df.where("false"), 0.9).count() == 0


def test_most_pairs_never_meet(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(f"p{i}", v.tolist()) for i, v in enumerate(vectors(rng, 3000, 60, lengths=[1] * 99 + [1.7]))]
    met = []
    whole = NP._visits
    monkeypatch.setattr(NP, "_visits", lambda grouped, *rest: met.append((grouped, whole(grouped, *rest))) or met[-1][1])
    NP.near_pairs(spark.createDataFrame(rows, "id string, embedding array<float>"), 0.95)
    grouped, visits = met[0]
    sizes = grouped.groupBy(F.col("home").alias("group")).count()
    scored = visits.select(F.explode("groups").alias("group")).join(sizes, "group").agg(F.sum("count")).first()[0]
    assert scored < 0.2 * 3000 * 3000 / 2


def test_a_vector_travels_to_few_blocks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [(f"p{i}", v.tolist()) for i, v in enumerate(vectors(rng, 3000, 60))]
    sent = []
    whole = NP._meetings
    monkeypatch.setattr(NP, "_meetings", lambda rows, *rest: sent.append(rows) or whole(rows, *rest))
    NP.near_pairs(spark.createDataFrame(rows, "id string, embedding array<float>"), 0.5, part_rows=100)
    assert sent[0].count() < 12 * 3000


def test_copies_travel_together_and_pairs_are_not_shuffled(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(f"p{i}-{copy}", v.tolist()) for i, v in enumerate(vectors(rng, 40, 40, lengths=[1])) for copy in range(300)]
    df = spark.createDataFrame(rows, "id string, embedding array<float>")
    sent = []
    whole = NP._meetings
    monkeypatch.setattr(NP, "_meetings", lambda rows, *rest: sent.append(rows) or whole(rows, *rest))
    pairs = NP.near_pairs(df.union(df), 0.999, part_rows=4)
    assert sent[0].count() < len(rows) / 10
    assert "Aggregate [query_id" not in pairs._jdf.queryExecution().optimizedPlan().toString()
    same = F.substring_index("query_id", "-", 1) == F.substring_index("doc_id", "-", 1)
    assert pairs.where(same & F.expr("query_id < doc_id")).distinct().count() == pairs.where(same).count() == 40 * 300 * 299 // 2
