"""Physical plans: pushdown, pruning, group limits, no row-at-a-time Python."""

from pyspark.sql import functions as F

from pagelens.operators import layout as L
from pagelens.operators import ocr as O
from pagelens.operators import retrieval as R


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_pushes_filter_to_scan(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/ocr_runs.parquet")
    plan = _plan(O.lookup_document(runs, "pg00-0000001"))
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,pg00-0000001)]" in plan


def test_flatten_prunes_image_bytes(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/layout_pages.parquet")
    plan = _plan(L.flatten_regions(pages))
    assert "bytes" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_uses_group_limit_and_no_row_udf(spark, sf001):
    qv = spark.read.parquet(f"{sf001}/query_vectors.parquet")
    pv = spark.read.parquet(f"{sf001}/page_vectors.parquet")
    top = R.top_k_pages(qv, pv, 10)
    plan = _plan(top)
    assert "BatchEvalPython" not in plan
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "WindowGroupLimit" in _plan(R.top_k_pages(qv, pv, 10))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_latest_runs_aggregates_partially(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/ocr_runs.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(O.latest_runs(runs))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_max" in plan
    assert F is not None


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapCoGroups", "FlatMapGroupsInPandas", "PythonUDF")
# Queries that score vectors, cluster them or run models use Python on purpose.
PYTHON_ALLOWED = {
    "score_all_pairs", "top_k_pages", "judge_results", "precision_at_k", "mean_precision", "recall_at_k",
    "reciprocal_rank", "ndcg_at_k", "precision_histogram", "lenient_precision_values", "cluster_page_vectors", "prepare_scanned_pages", "order_page_regions",
    "approx_top_k_pages", "duplicate_page_pairs", "retrieve_top10_and_evaluate", "result_slice",
    "retrieved_documents", "retrieved_queries", "metrics_export", "results_for_query", "lookup_query_metric",
    "hit_details", "overview_kpis", "export_report_bundle", "load_report_bundle", "precision_value_counts",
    "retrieval_summary", "stream_top10_for_new_queries", "stream_ocr_quality_counts",
}


def test_relational_queries_stay_in_the_jvm(spark, data_root):
    from pagelens.__main__ import _queries

    folder = f"{data_root}/sf0.001"
    for name, fn in sorted(_queries().items()):
        if name in PYTHON_ALLOWED:
            continue
        plan = _plan(fn(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_one_python_stage_per_model_stage(spark):
    from pyspark import cloudpickle

    import doubles
    from pagelens.operators import inference as INF

    cloudpickle.register_pickle_by_value(doubles)
    corpus = spark.createDataFrame(
        [("p1", (b"400 400\\nsome text here", None), "d", 1)],
        "id string, image struct<bytes:binary,path:string>, doc_name string, page_number int",
    )
    ocr_plan = _plan(INF.ocr_pages(corpus, doubles.Decoder(), doubles.recognizer_factory()))
    assert ocr_plan.count("MapInArrow") == 1
    texts = spark.createDataFrame([("a", "alpha"), ("b", " ")], "id string, text string")
    emb_plan = _plan(INF.embed_texts(texts, "id", "text", doubles.encoder_factory).where("id = 'a'"))
    assert emb_plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in ocr_plan + emb_plan
