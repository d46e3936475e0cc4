"""Refreshed results against ranking all pages anew, on vectors made here."""

import numpy as np
import pytest

from pagelens.operators import refresh as RF
from pagelens.operators import retrieval as RT
from pagelens.plans import jobs as J

PAGE, QUERY = "doc_id string, embedding array<float>", "query_id string, embedding array<float>"


@pytest.fixture(scope="module")
def made(spark):
    rng = np.random.default_rng(4)
    vector = lambda: [float(x) for x in rng.integers(-3, 4, 6)]  # small whole numbers give many ties
    pages = {f"p{i:03}": vector() for i in range(120)}
    queries = spark.createDataFrame([(f"q{i:02}", vector()) for i in range(30)] + [("none", None)], QUERY).cache()
    judged = spark.createDataFrame([(f"q{i % 30:02}", f"p{i:03}", i % 3) for i in range(120)], "query_id string, corpus_id string, score int").cache()
    return pages, queries, judged, vector


def frame(spark, pages):
    return spark.createDataFrame([*pages.items(), *list(pages.items())[:3]], PAGE).repartition(3)


def rows(df):
    return sorted(map(tuple, df.collect()))


def refreshed(spark, scratch, made, before, now, name="new"):
    _, queries, judged, _ = made
    J.retrieval_job(queries, frame(spark, before), judged, f"{scratch}/old-{name}", 5)
    old = [spark.read.parquet(f"{scratch}/old-{name}/{part}") for part in ("results", "metrics")]
    run = J.refresh_results(*old, frame(spark, before), frame(spark, now), queries, judged, f"{scratch}/{name}", 5)
    J.retrieval_job(queries, frame(spark, now), judged, f"{scratch}/whole-{name}", 5)
    for part in ("results", "metrics"):
        assert rows(spark.read.parquet(f"{scratch}/{name}/{part}")) == rows(spark.read.parquet(f"{scratch}/whole-{name}/{part}"))
    return run.counts


def test_any_change_gives_what_ranking_anew_gives(spark, scratch, made):
    pages, *_, vector = made
    ids = list(pages)
    now = {i: vector() if n % 7 == 0 else v for n, (i, v) in enumerate(pages.items()) if n % 11} | {f"new{n}": vector() for n in range(9)}
    counts = refreshed(spark, scratch, made, pages, now)
    assert 0 < counts["ranked_queries"] < 31 and counts["changed_pages"] == len([i for i in set(ids) | set(now) if pages.get(i) != now.get(i)])


def test_no_change_ranks_and_changes_nothing(spark, scratch, made):
    pages = made[0]
    counts = refreshed(spark, scratch, made, pages, pages)
    assert (counts["changed_pages"], counts["ranked_queries"], counts["changed_queries"]) == (0, 0, 0)


def test_only_queries_that_lost_a_hit_are_ranked_anew(spark, scratch, made):
    pages, queries, *_ = made
    top = RT.top_k_pages(queries, frame(spark, pages), 5).collect()
    gone = top[0].doc_id
    counts = refreshed(spark, scratch, made, pages, {i: v for i, v in pages.items() if i != gone})
    assert counts["ranked_queries"] == len({r.query_id for r in top if r.doc_id == gone})
    best = {f"best{n}": [9.0 * x for x in r.embedding] for n, r in enumerate(queries.where("query_id < 'n' or query_id > 'q'").limit(3).collect())}
    assert refreshed(spark, scratch, made, pages, pages | best, "better")["ranked_queries"] == 0


def test_few_or_no_pages(spark, scratch, made):
    pages = made[0]
    few = dict(list(pages.items())[:3])
    assert refreshed(spark, scratch, made, few, dict(list(pages.items())[2:9]), "few")["ranked_queries"] == 0
    refreshed(spark, scratch, made, pages, few, "fewer")


def test_repeated_rows_and_dirty_vectors_are_no_change(spark):
    rows = [("a", [1.0, 2.0]), ("b", None), ("c", []), ("d", [float("nan")])]
    before, now = spark.createDataFrame(rows, PAGE), spark.createDataFrame(rows * 2 + [("e", None)], PAGE)
    assert [r.doc_id for r in RF.changed_pages(before, now).collect()] == ["e"]
