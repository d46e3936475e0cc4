"""A key holding a third of all rows still gives whole, exact results."""

import datetime as dt

from pyspark.sql import functions as F

from pagelens.operators import ocr as O
from pagelens.operators import retrieval as R

RUNS = "doc_id string, run_at timestamp, engine string, text_ocr string"


def test_hot_page_runs(spark):
    base = dt.datetime(2026, 3, 1)
    # Made-up run log: page "hot" was run 3000 times, 2000 other pages once or twice.
    rows = [("hot", base + dt.timedelta(minutes=i), f"e{i % 3}", f"text {i} of the hot page") for i in range(3000)]
    rows += [(f"p{i:05d}", base + dt.timedelta(hours=i % 50), "e1", f"page {i} text body") for i in range(2000)]
    rows += [(f"p{i:05d}", base + dt.timedelta(days=400), "e2", None) for i in range(0, 2000, 7)]
    runs = spark.createDataFrame(rows, RUNS).repartition(8)
    latest = {r.doc_id: r for r in O.latest_runs(runs).collect()}
    assert latest["hot"].text_ocr == "text 2999 of the hot page"
    assert latest["p00007"].text_ocr is None and latest["p00008"].text_ocr == "page 8 text body"
    counts = {r.status: r.pages for r in O.quality_counts(runs).collect()}
    assert counts == {"OK": 2001 - 286, "Empty": 286, "Error": 0}
    ch = {r.doc_id: r.changed for r in O.rerun_changes(runs).collect()}
    assert ch["hot"] and len(ch) == 1 + 286


def test_hot_document_and_repeated_vectors(spark):
    corpus = spark.createDataFrame(
        [(f"pg{i}", (None, None), "big" if i % 3 else f"doc{i}", 1) for i in range(3000)],
        "id string, image struct<bytes:binary,path:string>, doc_name string, page_number int",
    )
    runs = spark.createDataFrame([(f"pg{i}", dt.datetime(2026, 3, 1), "e", "some recognised text") for i in range(0, 3000, 2)], RUNS)
    by_doc = {r.doc_name: r for r in O.quality_by_document(corpus, runs).collect()}
    assert by_doc["big"].pages == 2000 and by_doc["big"].ocr_pages == 1000 and by_doc["big"].ok_pages == 1000
    # A third of all page-vector rows are copies of one row; the scorer sees it once.
    pages = spark.createDataFrame(
        [("dup", [1.0, 0.0])] * 1500 + [(f"d{i}", [0.0, float(i % 5)]) for i in range(3000)], "doc_id string, embedding array<float>"
    )
    queries = spark.createDataFrame([("q", [1.0, 1.0])], "query_id string, embedding array<float>")
    top = R.top_k_pages(queries, pages, 3).orderBy("rank").collect()
    assert [(r.doc_id, r.similarity) for r in top] == [("d1004", 4.0), ("d1009", 4.0), ("d1014", 4.0)]
    assert R.page_vectors(pages).where(F.col("id") == "dup").count() == 1
