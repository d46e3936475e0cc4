"""Report views: id search, slices, per-query views and hit details."""

from pagelens.operators import ocr as O
from pagelens.operators import reports as R

RUNS = "doc_id string, run_at timestamp, engine string, text_ocr string"
RES = "query_id string, doc_id string, similarity float, rank int"


def _runs(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    t1 = dt.datetime(2026, 3, 2, 12, 0, 0)
    # Made-up OCR log rows for the test; the newer run arrives first.
    return spark.createDataFrame(
        [
            ("doc-1", t1, "e2", "new text of doc one"),
            ("doc-1", t0, "e1", "old text"),
            ("doc-10", t0, "e1", None),
            ("DOC-2", t0, "e1", "Error_Load_Model: boom"),
            ("x-3", t0, "e1", "   "),
        ],
        RUNS,
    )


def test_find_documents_case_insensitive_regex(spark):
    rows = O.find_documents(_runs(spark), "  DOC-.  ", limit=1).collect()
    assert [(r.doc_id, r.matches) for r in rows] == [("DOC-2", 3)]
    everything = O.find_documents(_runs(spark), "", limit=None).collect()
    assert len(everything) == 4 and all(r.matches == 4 for r in everything)


def test_latest_run_wins_whatever_the_order(spark):
    got = {r.doc_id: r.text_ocr for r in O.page_texts(_runs(spark)).collect()}
    assert got["doc-1"] == "new text of doc one"
    look = O.lookup_document(_runs(spark), "doc-10").collect()
    assert [(r.text_ocr, r.status) for r in look] == [(None, "Empty")]
    assert O.lookup_document(_runs(spark), "nope").count() == 0


def test_slice_orders_ids_as_text(spark):
    rows = [(q, f"d{i}", 1.0 - i / 100, i + 1) for q in ("q-2", "q-10") for i in range(10)]
    res = spark.createDataFrame(rows, RES)
    got = [(r.query_id, r["rank"]) for r in R.result_slice(res, 15).collect()]
    assert got == [("q-10", i) for i in range(1, 11)] + [("q-2", i) for i in range(1, 6)]


def test_results_for_query_and_hit_details(spark):
    res = spark.createDataFrame([("q1", "doc-1", 0.9, 1), ("q1", "missing", 0.5, 2), ("q1", "DOC-2", 0.4, 3)], RES)
    assert [r["rank"] for r in R.results_for_query(res, "q1", 2).collect()] == [1, 2]
    queries = spark.createDataFrame([("q1", "a | query"), ("q1", "a | query")], "id string, text string")
    metrics = spark.createDataFrame([("q1", 1, 3, 1 / 3)], "query_id string, relevant_retrieved bigint, k_retrieved bigint, precision_at_10 double")
    rows = {r.doc_id: r for r in R.hit_details(res, queries, metrics, _runs(spark)).collect()}
    assert len(rows) == 3
    assert rows["missing"].text_ocr is None and rows["missing"].ocr_status == "Empty"
    assert rows["DOC-2"].ocr_status == "Error"
    assert rows["doc-1"].query_text == "a | query" and rows["doc-1"].snippet == "new text of doc one"


def test_row_counts(spark):
    a = spark.range(5)
    b = spark.range(0)
    assert {r.name: r.rows for r in R.row_counts({"a": a, "b": b}).collect()} == {"a": 5, "b": 0}


def test_engine_comparison_and_text_drift(spark):
    import datetime as dt

    t = [dt.datetime(2026, 4, 1, h) for h in range(4)]
    # Made-up OCR log rows for the test: p1 re-run with changed text, p2 re-run unchanged, p3 once.
    runs = spark.createDataFrame(
        [
            ("p1", t[0], "old", "a\nb"),
            ("p1", t[2], "new", "a\nb\n\nc d"),
            ("p2", t[1], "old", None),
            ("p2", t[3], "new", None),
            ("p2", t[3], "new", None),
            ("p3", t[0], "old", "x"),
        ],
        RUNS,
    )
    comp = [tuple(r) for r in O.engine_comparison(runs).collect()]
    assert comp == [("old", "new", 2, 1, 2.5)]
    drift = {r.doc_id: (r.previous_length, r.latest_length, r.previous_lines, r.latest_lines, r.length_change) for r in O.text_drift(runs).collect()}
    assert drift == {"p1": (3, 8, 2, 3, 5), "p2": (0, 0, 0, 0, 0)}
