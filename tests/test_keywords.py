"""Keyword search, fused rankings, edit distances and exact vector products on small made-up tables."""

import math
import random

import numpy as np
import pytest
from pagelens.operators.ocr import edit_distances
from pagelens.operators.retrieval import duplicate_page_pairs, top_k_pages
from pagelens.plans import jobs
from pagelens.plans.jobs import fused_job


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distances_equal_brute_force(spark):
    rng = random.Random(2)
    made = lambda n: "".join(rng.choices("ab é好😀", k=n))
    pairs = [(None, "x"), (None, None), ("", "abc"), ("Same", "same"), ("é", "e"), ("😀a", "a")]
    pairs += [(made(rng.randint(0, 90)), made(rng.randint(0, 90))) for _ in range(40)] + [("a" * 700, "b" * 400), (made(600), made(10))]
    rows = [(str(i), at, "e", t) for i, p in enumerate(pairs) for at, t in enumerate(p)] + [("once", 1, "e", "t"), ("0", -1, "e", "older"), ("0", 1, "e", "x")]
    got = {r.doc_id: r.edit_distance for r in edit_distances(spark.createDataFrame(rows, "doc_id string, run_at int, engine string, text_ocr string")).collect()}
    assert got == {str(i): distance(a or "", b or "") for i, (a, b) in enumerate(pairs)}


def test_fused_job_compares_three_rankings(spark, scratch):
    vectors = lambda key, rows: spark.createDataFrame(rows, f"{key} string, embedding array<float>")
    runs = spark.createDataFrame([("a", 1, "e", "old words"), ("a", 2, "e", "river"), ("b", 1, "e", "lake")], "doc_id string, run_at int, engine string, text_ocr string")
    queries = spark.createDataFrame([("q", "lake")], "id string, text string")
    judged = spark.createDataFrame([("q", "b", 1)], "query_id string, corpus_id string, score int")
    job = fused_job(vectors("query_id", [("q", [1.0, 0.0])]), vectors("doc_id", [("a", [1.0, 0.0])]), runs, queries, judged, scratch)
    assert job.figures == {"keyword": 1.0, "vector": 0.0, "fused": 0.5}
    assert {r.ranking: r.mean_precision for r in spark.read.parquet(f"{scratch}/comparison").collect()} == job.figures


def test_infinite_values_count_over_the_shorter_length_only(spark):
    pages = spark.createDataFrame([("long", [1.0, 2.0, math.inf]), ("short", [3.0]), ("inf", [math.inf, 1.0])], "doc_id string, embedding array<float>")
    queries = spark.createDataFrame([("q", [1.0, 1.0]), ("i", [2.0, math.inf])], "query_id string, embedding array<float>")
    got = {(r.query_id, r.doc_id): r.similarity for r in top_k_pages(queries, pages).collect()}
    assert got == {("q", "long"): 3.0, ("q", "short"): 3.0, ("q", "inf"): math.inf, ("i", "long"): math.inf, ("i", "short"): 6.0, ("i", "inf"): math.inf}


def test_a_product_just_under_the_threshold_is_no_duplicate(spark):
    x = np.float32(0.95)  # lies just under 0.95 as a double
    below, above = float(x), float(np.nextafter(x, np.float32(1)))
    rows = [("a", [1.0]), ("b", [below]), ("c", [above])]
    got = duplicate_page_pairs(spark.createDataFrame(rows, "doc_id string, embedding array<float>"), 0.95).collect()
    assert {(r.doc_a, r.doc_b) for r in got} == {("a", "c")} and below < 0.95 < above


def test_texts_are_shuffled_instead_of_their_terms(spark, monkeypatch, tmp_path):
    runs = spark.createDataFrame([("a", 1, "e", "old words"), ("a", 2, "e", "New words")], "doc_id string, run_at int, engine string, text_ocr string")
    queries, judgements = spark.createDataFrame([("q", "new")], "id string, text string"), spark.createDataFrame([("q", "a", 1)], "query_id string, corpus_id string, score int")
    plans = []
    write = jobs.S.write_table
    monkeypatch.setattr(jobs.S, "write_table", lambda df, *rest: plans.append(df._jdf.queryExecution().sparkPlan().toString()) or write(df, *rest))
    found = jobs.keyword_job(runs, queries, judgements, str(tmp_path / "out")).frame.collect()
    assert [(r.query_id, r.doc_id, r.is_relevant) for r in found] == [("q", "a", 1)]
    partial = [line for line in plans[0].splitlines() if "partial_max" in line]
    assert partial and not any("regexp_extract_all" in line for line in partial)
    assert [r.terms for r in spark.read.parquet(str(tmp_path / "out/page_terms")).collect()] == [["new", "words"]]
