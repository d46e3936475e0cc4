"""Ready-made queries over a folder of the standard tables.

Every function takes a session and the folder holding the tables (one
Parquet file or folder per table: ``layout_pages``, ``layout_categories``,
``page_images``, ``corpus_pages``, ``search_queries``, ``judgements``,
``ocr_runs``, ``page_vectors``, ``query_vectors``) and returns a DataFrame.
Jobs that write tables write them under a fresh folder inside the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.functions import text as TX
from pagelens.operators import clustering as K
from pagelens.operators import evaluation as E
from pagelens.operators import layout as L
from pagelens.operators import ocr as O
from pagelens.operators import pages as PG
from pagelens.operators import periods as PD
from pagelens.operators import queries as Q
from pagelens.operators import reading_order as RO
from pagelens.operators import reports as R
from pagelens.operators import retrieval as RT
from pagelens.operators import text_search as TS
from pagelens.operators import vectors as VQ
from pagelens.plans import jobs as J
from pagelens.session import work_dir
from pagelens.sources import csv as C
from pagelens.sources import tables as S
from pagelens.streaming import upserts as U

LAYOUT_ROOT = "file:/mnt/layout/"
TOP_K = 10
SLICE_ROWS = 1000
SEARCH_PATTERNS = ["RÉSUMÉ", "(cla|pla)iph?[aeiou]r", "from (the|an?) pl", "error_load_model", "ph[^ ]{9,}ct"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the standard tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Layout ---------------------------------------------------------------------


def describe_layout_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested schema of the raw layout source, one row per field."""
    return S.describe_table(S.read_source(spark, _path(tables_dir, "layout_pages")))


def flatten_layout_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the regions table (one row per annotation) and return it."""
    out = work_dir(spark, "regions")
    n = J._write_counted(L.flatten_regions(table(spark, tables_dir, "layout_pages")), out, "regions")
    J.log.info("regions written: %d", n)
    return spark.read.parquet(out)


def layout_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return region count and mean area per category, largest count first."""
    out = work_dir(spark, "category_stats")
    S.write_table(L.category_stats(L.flatten_regions(table(spark, tables_dir, "layout_pages"))), out, 1)
    return L._ordered(spark.read.parquet(out), "num_regions")


def layout_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return each category's share of all regions, largest first."""
    out = work_dir(spark, "category_shares")
    S.write_table(L.category_shares(L.flatten_regions(table(spark, tables_dir, "layout_pages"))), out, 1)
    return L._ordered(spark.read.parquet(out), "ratio")


def layout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole layout job: regions, stats and shares written; count, mean area and share returned."""
    out = work_dir(spark, "layout")
    J.layout_job(spark, _path(tables_dir, "layout_pages"), out)
    return L._ordered(spark.read.parquet(f"{out}/_category_report"), "num_regions")


def layout_page_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct page, path and category triples among the regions."""
    return L.page_categories(L.flatten_regions(table(spark, tables_dir, "layout_pages")))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage of the layout job."""
    return L.stage_row_counts(table(spark, tables_dir, "layout_pages"))


def dedupe_layout_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the raw pages with one row per page id."""
    out = work_dir(spark, "layout_pages_clean")
    S.write_table(L.distinct_pages(table(spark, tables_dir, "layout_pages")), out)
    return spark.read.parquet(out)


def quarantine_invalid_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid regions and quarantined ones; return the quarantined with their reason."""
    out = work_dir(spark, "region_checks")
    checked = L.check_regions(
        L.flatten_regions(table(spark, tables_dir, "layout_pages")), table(spark, tables_dir, "layout_categories")
    )
    S.write_table(checked, f"{out}/_checked")
    checked = spark.read.parquet(f"{out}/_checked")
    S.write_table(checked.where(F.col("reason").isNull()).drop("reason"), f"{out}/regions")
    S.write_table(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select(
        "image_id", "bbox", "category_id", "area", "iscrowd", "reason"
    )


def region_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region pairs on one page with intersection over union of at least 0.5."""
    return L.region_overlap_pairs(table(spark, tables_dir, "layout_pages"))


def category_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages holding both categories, per category pair."""
    return L.category_cooccurrence(table(spark, tables_dir, "layout_pages"))


def order_page_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's regions in reading order, column by column."""
    return RO.order_regions(table(spark, tables_dir, "layout_pages"))


def regions_per_page_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per region count."""
    return L.regions_per_page(table(spark, tables_dir, "layout_pages"))


def area_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of region area per category."""
    return L.area_quantiles(table(spark, tables_dir, "layout_pages"))


def attach_page_image_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each layout page's image file content from the file listing."""
    return L.attach_image_bytes(
        table(spark, tables_dir, "layout_pages"), table(spark, tables_dir, "page_images"), LAYOUT_ROOT
    )


def write_table_overwrite(spark: SparkSession, tables_dir: str, files: int | None = 4) -> DataFrame:
    """Write the regions twice to one path (the second replaces the first) and read them back."""
    out = work_dir(spark, "regions_overwrite")
    regions = L.flatten_regions(table(spark, tables_dir, "layout_pages"))
    S.write_table(regions.limit(1), out)
    S.write_table(regions, out, files)
    return spark.read.parquet(out)


# OCR text -------------------------------------------------------------------


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "ocr_runs")


def clean_ocr_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct logged run with its cleaned text."""
    return O.clean_run_texts(_runs(spark, tables_dir))


def ocr_error_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct logged run flagged when it is an error marker."""
    return O.run_error_flags(_runs(spark, tables_dir))


def ocr_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct logged run classified Error, Empty or OK."""
    return O.run_status(_runs(spark, tables_dir))


def text_snippets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A display snippet of each page's latest OCR text."""
    return O.page_snippets(_runs(spark, tables_dir))


def embedding_input_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text an encoder sees for each page."""
    return O.embedding_inputs(_runs(spark, tables_dir))


def ocr_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages by status of their latest OCR text, three rows."""
    return O.quality_counts(_runs(spark, tables_dir))


def ocr_text_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages by length bucket of their latest OCR text, six rows."""
    return O.length_profile(_runs(spark, tables_dir))


def ocr_rerun_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest against previous run for pages run at least twice."""
    return O.rerun_changes(_runs(spark, tables_dir))


def ocr_engine_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-run pages per engine pair: how many, how many changed, mean length change."""
    return O.engine_comparison(_runs(spark, tables_dir))


def ocr_text_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-run pages: text length and line counts before and after the latest run."""
    return O.text_drift(_runs(spark, tables_dir))


def ocr_text_edit_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-run pages: character edit distance between the previous and the latest text."""
    return O.edit_distances(_runs(spark, tables_dir))


def recover_ocr_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus page's latest good text; also writes the good texts and the pages to run again."""
    out = work_dir(spark, "recovered_texts")
    S.write_table(O.recover_texts(table(spark, tables_dir, "corpus_pages"), _runs(spark, tables_dir)), f"{out}/pages")
    pages = spark.read.parquet(f"{out}/pages")
    good = F.col("state").isin("current", "recovered")
    S.write_table(pages.where(good).select("doc_id", "text_ocr"), f"{out}/ocr")
    S.write_table(pages.where(~good).select("doc_id", "state"), f"{out}/queue")
    return pages


def upsert_ocr_reruns(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Merge the logged runs, in arrival batches, into a per-page latest-run table."""
    runs = _runs(spark, tables_dir).select(*O.RUN_COLUMNS)
    out = work_dir(spark, "page_ocr")
    current = spark.createDataFrame([], runs.schema)
    for b in range(batches):
        batch = runs.where(F.pmod(F.xxhash64("doc_id", "run_at"), F.lit(batches)) == b)
        path = f"{out}/v{b}"
        S.write_table(O.merge_latest(current, batch), path)
        current = spark.read.parquet(path)
    return current


def daily_ocr_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, pages, error markers and blank texts per UTC day."""
    return O.daily_runs(_runs(spark, tables_dir))


def stream_daily_ocr_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-level OCR counts, kept by a stream that appends each distinct run once."""
    out = work_dir(spark, "stream_daily")
    U.distinct_runs_stream(
        _stream(spark, tables_dir, "ocr_runs"), f"{out}/table", f"{out}/checkpoint", **_state(spark, tables_dir, "ocr_runs")
    ).awaitTermination()
    return U.read_daily_runs(spark, f"{out}/table")


def find_documents_by_id(spark: SparkSession, tables_dir: str, pattern: str = "PG00-00001.", limit: int = 5000) -> DataFrame:
    """Pages whose id matches a case-insensitive pattern, with the match count."""
    return O.find_documents(_runs(spark, tables_dir), pattern, limit)


def _first_value(df: DataFrame, col: str) -> str | None:
    return df.agg(F.min(col).alias("v")).first()["v"]


def search_page_texts(spark: SparkSession, tables_dir: str, patterns: list[str] | None = None) -> DataFrame:
    """Pages whose latest OCR text holds a pattern, found through a trigram index that is written first. (takes `patterns`)"""
    index = work_dir(spark, "text_index")
    TS.build_text_index(O.page_texts(table(spark, tables_dir, "ocr_runs")), index)
    return TS.search_texts(spark, index, patterns or SEARCH_PATTERNS)


def distinct_pages_over_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated pages with an OCR run in the 1, 7, 28 and 91 days up to each day, from daily sketches that are written first."""
    out = work_dir(spark, "daily_sketches")
    PD.update_daily_sketches(table(spark, tables_dir, "ocr_runs"), out)
    return PD.distinct_pages(spark.read.schema("sketch binary, day date").parquet(out))


def lookup_document(spark: SparkSession, tables_dir: str, doc_id: str | None = None) -> DataFrame:
    """One page's OCR text and status (by default the smallest logged page id)."""
    runs = _runs(spark, tables_dir)
    return O.lookup_document(runs, doc_id if doc_id is not None else _first_value(runs, "doc_id"))


def ocr_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus pages through OCR against the corpus size."""
    return O.ocr_progress(table(spark, tables_dir, "corpus_pages"), _runs(spark, tables_dir))


def ocr_quality_by_source_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OCR outcomes per source document."""
    return O.quality_by_document(table(spark, tables_dir, "corpus_pages"), _runs(spark, tables_dir))


def embedding_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus pages with OCR, usable text and usable vectors."""
    return VQ.embedding_coverage(
        table(spark, tables_dir, "corpus_pages"), _runs(spark, tables_dir), table(spark, tables_dir, "page_vectors")
    )


def write_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write page OCR text as CSV and read it back with a declared schema."""
    out = work_dir(spark, "ocr_csv")
    C.write_csv(O.page_texts(_runs(spark, tables_dir)), out)
    return C.read_csv(spark, out, "doc_id string, text_ocr string")


# Queries --------------------------------------------------------------------


def drop_blank_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries whose text can be embedded."""
    return Q.drop_blank_texts(table(spark, tables_dir, "search_queries").select("id", "text"))


def query_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id | text`` labels and their split."""
    return Q.query_labels(table(spark, tables_dir, "search_queries"))


def select_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page and query texts in one shape."""
    return Q.select_texts(_runs(spark, tables_dir), table(spark, tables_dir, "search_queries"))


def queries_without_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries that can get no precision, with the reason."""
    return Q.queries_without_metrics(table(spark, tables_dir, "search_queries"), table(spark, tables_dir, "query_vectors"))


# Judgements -----------------------------------------------------------------


def read_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The judgement table as stored."""
    return S.read_table(spark, _path(tables_dir, "judgements"))


def positive_judgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judgements scoring above 0, renamed."""
    return E.positive_judgements(table(spark, tables_dir, "judgements"))


def dedupe_judgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One judgement per query and page with the highest score."""
    return E.dedupe_judgements(table(spark, tables_dir, "judgements"))


def unreachable_judgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevant judgements retrieval can never hit."""
    return VQ.unreachable_judgements(
        table(spark, tables_dir, "judgements"), table(spark, tables_dir, "corpus_pages"), table(spark, tables_dir, "page_vectors")
    )


# Vectors and retrieval -------------------------------------------------------


def _qv(spark, d):
    return table(spark, d, "query_vectors")


def _pv(spark, d):
    return table(spark, d, "page_vectors")


def score_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every query vector against every page vector."""
    return RT.score_all_pairs(_qv(spark, tables_dir), _pv(spark, tables_dir))


def top_k_pages(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Each query's exact top ``k`` pages."""
    return RT.top_k_pages(_qv(spark, tables_dir), _pv(spark, tables_dir), k)


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top 10 written once and read back, so later steps never rescore."""
    out = work_dir(spark, "results")
    S.write_table(RT.top_k_pages(_qv(spark, tables_dir), _pv(spark, tables_dir), TOP_K), out)
    return spark.read.parquet(out)


def _judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.judge_results(_results(spark, tables_dir), table(spark, tables_dir, "judgements"))


def _metrics(spark: SparkSession, tables_dir: str, results: DataFrame | None = None) -> DataFrame:
    results = results if results is not None else _results(spark, tables_dir)
    return E.precision_at_k(E.judge_results(results, table(spark, tables_dir, "judgements")), TOP_K)


def judge_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each top-10 hit marked relevant or not."""
    return _judged(spark, tables_dir)


def precision_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision@10 per query."""
    return _metrics(spark, tables_dir)


def mean_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean Precision@10."""
    return E.mean_precision(_metrics(spark, tables_dir))


def recall_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall@10 per query with relevant pairs."""
    return E.recall_at_k(_results(spark, tables_dir), table(spark, tables_dir, "judgements"), TOP_K)


def reciprocal_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reciprocal rank of the first relevant hit."""
    return E.reciprocal_rank(_judged(spark, tables_dir), TOP_K)


def ndcg_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graded nDCG@10."""
    return E.ndcg_at_k(_results(spark, tables_dir), table(spark, tables_dir, "judgements"), TOP_K)


def precision_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty equal-width bins of Precision@10."""
    return E.precision_histogram(_metrics(spark, tables_dir))


def lenient_precision_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision@10 written as CSV, read back as text and parsed leniently."""
    out = work_dir(spark, "metrics_text")
    C.write_csv(_metrics(spark, tables_dir).select("query_id", "precision_at_10"), out)
    text = C.read_csv(spark, out, "query_id string, precision_at_10 string")
    return text.select("query_id", TX.to_number(F.col("precision_at_10")).alias("value"))


def vector_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dot product of each judged pair with vectors on both sides."""
    return RT.judged_pair_scores(table(spark, tables_dir, "judgements"), _qv(spark, tables_dir), _pv(spark, tables_dir))


def l2_normalize_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct page vector scaled to unit length."""
    return VQ.normalize_vectors(_pv(spark, tables_dir))


def validate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean and quarantined page vectors; return the failures."""
    out = work_dir(spark, "vector_checks")
    S.write_table(VQ.check_vectors(_pv(spark, tables_dir)), f"{out}/_checked")
    checked = spark.read.parquet(f"{out}/_checked")
    S.write_table(checked.where(F.col("reason").isNull()).select("doc_id", "model", "embedding"), f"{out}/clean")
    S.write_table(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("doc_id", "length", "reason")


def duplicate_page_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.95) -> DataFrame:
    """Pairs of different pages with nearly identical vectors."""
    return RT.duplicate_page_pairs(_pv(spark, tables_dir), threshold)


def cluster_page_vectors(spark: SparkSession, tables_dir: str, k: int = 60) -> DataFrame:
    """K-means cluster of every page with one distinct valid vector."""
    return K.cluster_page_vectors(_pv(spark, tables_dir), k)


def approx_top_k_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top 10 per query by an inverted file."""
    return K.approx_top_k_pages(_qv(spark, tables_dir), _pv(spark, tables_dir), TOP_K).select(
        "query_id", "rank", "doc_id", "similarity"
    )


def approx_distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids across the retrieval tables."""
    return VQ.approx_distinct_ids(
        {
            "corpus_pages.id": table(spark, tables_dir, "corpus_pages").select("id"),
            "ocr_runs.doc_id": _runs(spark, tables_dir).select("doc_id"),
            "page_vectors.doc_id": _pv(spark, tables_dir).select("doc_id"),
            "search_queries.id": table(spark, tables_dir, "search_queries").select("id"),
        }
    )


def retrieve_top10_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retrieval job: results and metrics written, metrics returned."""
    out = work_dir(spark, "retrieval")
    return J.retrieval_job(_qv(spark, tables_dir), _pv(spark, tables_dir), table(spark, tables_dir, "judgements"), out).frame


def keyword_search_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword search over whole page texts: results and metrics written, results returned."""
    return J.keyword_job(
        _runs(spark, tables_dir), table(spark, tables_dir, "search_queries"), table(spark, tables_dir, "judgements"), work_dir(spark, "keyword_search"), TOP_K
    ).frame


def _fused_search(spark: SparkSession, tables_dir: str, out: str) -> J.JobResult:
    queries, judgements = table(spark, tables_dir, "search_queries"), table(spark, tables_dir, "judgements")
    return J.fused_job(_qv(spark, tables_dir), _pv(spark, tables_dir), _runs(spark, tables_dir), queries, judgements, out, TOP_K)


def fused_search_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector and keyword search fused into one top 10 per query, and compared with both."""
    return _fused_search(spark, tables_dir, work_dir(spark, "fused_search")).frame


def compare_search_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether vector, keyword or fused search is better: the difference in mean Precision@10 of each two, with a 95% interval."""
    out = work_dir(spark, "compared_search")
    _fused_search(spark, tables_dir, out)
    folders = {"vector": f"{out}/vector/metrics", "keyword": f"{out}/keyword/metrics", "fused": f"{out}/metrics"}
    return E.compare_precision({name: spark.read.parquet(folder) for name, folder in folders.items()}, TOP_K)


# Reports --------------------------------------------------------------------


def result_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1000 results by query id and rank."""
    return R.result_slice(_results(spark, tables_dir), SLICE_ROWS)


def _slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "slice")
    S.write_table(R.result_slice(_results(spark, tables_dir), SLICE_ROWS), out, 1)
    return spark.read.parquet(out)


def retrieved_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OCR text of the pages in the result slice."""
    return R.retrieved_documents(_runs(spark, tables_dir), _slice(spark, tables_dir))


def retrieved_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries in the result slice, with their text."""
    return R.retrieved_queries(table(spark, tables_dir, "search_queries"), _slice(spark, tables_dir))


def metrics_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every query's Precision@10 as the bundle's metrics CSV and return it."""
    out = work_dir(spark, "metrics_csv")
    C.write_csv(R.metrics_export(_metrics(spark, tables_dir)), out)
    return C.read_csv(spark, out, J.BUNDLE_PARTS["metrics"])


def results_for_query(spark: SparkSession, tables_dir: str, query_id: str | None = None, k: int = TOP_K) -> DataFrame:
    """One query's hits in rank order (by default the smallest query id with results)."""
    res = _results(spark, tables_dir)
    return R.results_for_query(res, query_id if query_id is not None else _first_value(res, "query_id"), k)


def lookup_query_metric(spark: SparkSession, tables_dir: str, query_id: str | None = None) -> DataFrame:
    """One query's Precision@10 (by default the smallest query id with a metric)."""
    m = _metrics(spark, tables_dir)
    return R.lookup_query_metric(m, query_id if query_id is not None else _first_value(m, "query_id"))


def hit_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit with query text, precision, page text, snippet and status."""
    res = _results(spark, tables_dir)
    return R.hit_details(res, table(spark, tables_dir, "search_queries"), _metrics(spark, tables_dir, res), _runs(spark, tables_dir))


def precision_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries per Precision@10 value."""
    return R.precision_value_counts(_metrics(spark, tables_dir))


def retrieval_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries evaluated, queries with a relevant hit, hit rate and mean Precision@10."""
    return R.retrieval_summary(_metrics(spark, tables_dir))


def precision_by_source_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean Precision@10 of the queries whose relevant pages lie in each source document."""
    return R.precision_by_source_document(
        _metrics(spark, tables_dir), table(spark, tables_dir, "judgements"), table(spark, tables_dir, "corpus_pages")
    )


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of a retrieval run."""
    res = _results(spark, tables_dir)
    return R.overview_kpis(res, _metrics(spark, tables_dir, res), _runs(spark, tables_dir))


def export_report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four-part CSV bundle and return its result slice."""
    out = work_dir(spark, "bundle")
    res = _results(spark, tables_dir)
    return J.export_bundle(
        res, _metrics(spark, tables_dir, res), _runs(spark, tables_dir), table(spark, tables_dir, "search_queries"), out, SLICE_ROWS
    ).frame


def load_report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a bundle, then report each part's presence and row count as read back."""
    out = work_dir(spark, "bundle")
    res = _results(spark, tables_dir)
    J.export_bundle(
        res, _metrics(spark, tables_dir, res), _runs(spark, tables_dir), table(spark, tables_dir, "search_queries"), out, SLICE_ROWS, verify=False
    )
    J.load_bundle(spark, out)
    return J.bundle_status(spark, out)


# Corpus pages ---------------------------------------------------------------


def select_corpus_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page ids and image bytes of every corpus row."""
    return PG.select_corpus(table(spark, tables_dir, "corpus_pages"))


def gate_page_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: header size, eligibility and reason."""
    return PG.gate_pages(table(spark, tables_dir, "corpus_pages"))


def fit_within_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resize target of each eligible page."""
    return PG.fit_pages(table(spark, tables_dir, "corpus_pages"))


def page_size_gate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per gate outcome, five rows."""
    return PG.gate_report(table(spark, tables_dir, "corpus_pages"))


def join_ocr_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's payload lines joined with single spaces."""
    return PG.payload_text(table(spark, tables_dir, "corpus_pages"))


def take_first_ordered(spark: SparkSession, tables_dir: str, n: int = 300) -> DataFrame:
    """The first ``n`` corpus rows by id."""
    return R.take_first(table(spark, tables_dir, "corpus_pages").select("id", "doc_name", "page_number"), n, ["id"])


# Streams --------------------------------------------------------------------


def _stream(spark: SparkSession, tables_dir: str, name: str, max_bytes: int = 256 << 20) -> DataFrame:
    # Every micro-batch visits all of the stream's state, so their number follows the bytes and not the files.
    # A one-name glob: a stream source takes folders or globs, not a single file path.
    path = f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    return U.stream_source(spark, path, table(spark, tables_dir, name).schema, max_bytes=max_bytes)


def _state(spark: SparkSession, tables_dir: str, name: str) -> dict:
    """State partitions for a stream over one table, sized by its row count."""
    return {"state_partitions": U.state_partitions_for(table(spark, tables_dir, name).count())}


def stream_judgement_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judgements streamed into a per-pair table keeping the highest score."""
    out = work_dir(spark, "stream_judgements")
    U.upsert_judgements(
        _stream(spark, tables_dir, "judgements"), f"{out}/table", f"{out}/checkpoint", **_state(spark, tables_dir, "judgements")
    ).awaitTermination()
    return U.read_judgement_table(spark, f"{out}/table")


def stream_ocr_run_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OCR runs streamed into a per-page latest-run table."""
    out = work_dir(spark, "stream_runs")
    U.upsert_latest_runs(
        _stream(spark, tables_dir, "ocr_runs"), f"{out}/table", f"{out}/checkpoint", **_state(spark, tables_dir, "ocr_runs")
    ).awaitTermination()
    return U.read_latest_runs(spark, f"{out}/table")


def stream_ocr_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OK, Empty and Error page counts kept current from streamed OCR runs."""
    out = work_dir(spark, "stream_quality")
    U.track_quality_counts(
        _stream(spark, tables_dir, "ocr_runs"), f"{out}/table", f"{out}/checkpoint", **_state(spark, tables_dir, "ocr_runs")
    ).awaitTermination()
    return U.read_tracked_counts(spark, f"{out}/table")


def stream_top10_for_new_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top 10 for each query vector arriving on a stream."""
    out = work_dir(spark, "stream_top10")
    U.top_k_for_new_queries(
        _stream(spark, tables_dir, "query_vectors"), _pv(spark, tables_dir), f"{out}/table", f"{out}/checkpoint", TOP_K,
        **_state(spark, tables_dir, "query_vectors"),
    ).awaitTermination()
    return U.read_top_k_answers(spark, f"{out}/table")


# Model stages (the caller supplies the models) ---------------------------------


def ocr_corpus_pages(spark: SparkSession, tables_dir: str, decoder, recognizer_factory) -> DataFrame:
    """OCR every corpus page once and write the OCR table."""
    out = work_dir(spark, "ocr")
    return J.ocr_job(table(spark, tables_dir, "corpus_pages"), out, decoder, recognizer_factory).frame


def embed_page_texts(spark: SparkSession, tables_dir: str, encoder_factory) -> DataFrame:
    """Embed each page's latest OCR text (blank texts skipped) and write the page vector table."""
    texts = O.page_texts(_runs(spark, tables_dir))
    out = work_dir(spark, "page_vectors")
    return J.embed_texts_job(texts, "doc_id", "text_ocr", encoder_factory, out, "doc_id").frame


def embed_page_passages(spark: SparkSession, tables_dir: str, encoder_factory) -> DataFrame:
    """Embed each page's whole latest OCR text in passages of 512 characters and write the passage vector table. (takes `encoder_factory`)"""
    from pagelens.operators import inference as INF

    out = work_dir(spark, "passage_vectors")
    n = J._write_counted(INF.embed_passages(O.page_texts(table(spark, tables_dir, "ocr_runs")), "doc_id", "text_ocr", encoder_factory), out, "passages")
    J.log.info("passages embedded: %d", n)
    return spark.read.parquet(out)


def embed_query_texts(spark: SparkSession, tables_dir: str, encoder_factory) -> DataFrame:
    """Embed each distinct query text (blank texts skipped) and write the query vector table."""
    qs = table(spark, tables_dir, "search_queries").select("id", "text").distinct()
    out = work_dir(spark, "query_vectors")
    return J.embed_texts_job(qs, "id", "text", encoder_factory, out, "query_id").frame


def embed_layout_page_images(spark: SparkSession, tables_dir: str, decoder, encoder_factory) -> DataFrame:
    """Encode each layout page image once; write vectors per page and category, and the rejects."""
    from pagelens.operators import inference as INF

    out = work_dir(spark, "image_vectors")
    vectors, rejects = INF.embed_page_images(
        table(spark, tables_dir, "layout_pages"),
        table(spark, tables_dir, "page_images"),
        LAYOUT_ROOT,
        decoder,
        encoder_factory,
        stage_path=f"{out}/_encoded",
    )
    S.write_table(vectors, f"{out}/vectors")
    S.write_table(rejects, f"{out}/rejects")
    return spark.read.parquet(f"{out}/vectors")


def layout_image_rejects(spark: SparkSession, tables_dir: str, decoder, encoder_factory) -> DataFrame:
    """Layout pages the image-embedding job drops, with the reason: no path, no file, undecodable, encode failed."""
    from pagelens.operators import inference as INF

    out = work_dir(spark, "image_rejects")
    _, rejects = INF.embed_page_images(
        table(spark, tables_dir, "layout_pages"),
        table(spark, tables_dir, "page_images"),
        LAYOUT_ROOT,
        decoder,
        encoder_factory,
        stage_path=f"{out}/_encoded",
    )
    S.write_table(rejects, f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def evaluate_retrieval_end_to_end(
    spark: SparkSession, tables_dir: str, decoder, recognizer_factory, encoder_factory
) -> DataFrame:
    """OCR, embedding, exact top 10 and Precision@10 from raw pages, queries and judgements."""
    out = work_dir(spark, "end_to_end")
    return J.evaluate_end_to_end(
        table(spark, tables_dir, "corpus_pages"),
        table(spark, tables_dir, "search_queries"),
        table(spark, tables_dir, "judgements"),
        decoder,
        recognizer_factory,
        encoder_factory,
        out,
    ).frame


def resume_ocr_after_stop(spark: SparkSession, tables_dir: str, ocr_path: str, decoder, recognizer_factory) -> DataFrame:
    """Continue the OCR job whose table is at ``ocr_path``, adding only pages without a row."""
    return J.resume_ocr(table(spark, tables_dir, "corpus_pages"), ocr_path, decoder, recognizer_factory).frame


def incremental_page_embeddings(spark: SparkSession, tables_dir: str, previous: DataFrame, encoder_factory) -> DataFrame:
    """Bring an earlier page vector table up to date with the current OCR runs."""
    out = work_dir(spark, "page_vectors")
    return J.refresh_page_embeddings(_runs(spark, tables_dir), previous, encoder_factory, out).frame


def stream_ocr_new_pages(spark: SparkSession, tables_dir: str, decoder, recognizer_factory) -> DataFrame:
    """OCR corpus pages arriving on a stream, each page id once across batches and restarts."""
    from pagelens.operators import inference as INF

    out = work_dir(spark, "stream_ocr")

    def process(batch: DataFrame) -> DataFrame:
        return INF.ocr_pages(batch, decoder, recognizer_factory)

    U.append_new_pages(
        _stream(spark, tables_dir, "corpus_pages"), f"{out}/table", f"{out}/checkpoint", process, key="id",
        **_state(spark, tables_dir, "corpus_pages"),
    ).awaitTermination()
    return U.read_appended(spark, f"{out}/table")


def refresh_results_after_page_changes(spark: SparkSession, tables_dir: str, previous: str, before: DataFrame) -> DataFrame:
    """Stored top-10 results and metrics brought up to date with the current page vectors. (takes `previous`, the folder they are in, and `before`, the page vectors they were made from)"""
    old = {name: spark.read.parquet(f"{previous}/{name}") for name in ("results", "metrics")}
    now, queries, judgements = (table(spark, tables_dir, name) for name in ("page_vectors", "query_vectors", "judgements"))
    return J.refresh_results(old["results"], old["metrics"], before, now, queries, judgements, work_dir(spark, "refreshed_results"), TOP_K).frame


def prepare_page_images(spark: SparkSession, tables_dir: str, decoder) -> DataFrame:
    """Decode, gate and resize every corpus page image, reporting sizes and failures."""
    from pagelens.operators import inference as INF

    return INF.prepare_images(table(spark, tables_dir, "corpus_pages"), decoder)


def prepare_scanned_pages(spark: SparkSession, tables_dir: str, decoder=None) -> DataFrame:
    """Decode every page scan to RGB, gate it, shrink it and hand it on; returns sizes and mean colours, or why not. (takes `decoder`)"""
    from pagelens.functions.png import ChannelMeans, PngDecoder
    from pagelens.operators import inference as INF

    scans = table(spark, tables_dir, "scanned_pages").withColumnRenamed("scan_id", "id")
    pages = INF.prepare_images(scans, decoder or PngDecoder(), ChannelMeans, headers=False)
    colours = [F.col("features")[i].alias(c) for i, c in enumerate(["red", "green", "blue"])]
    return pages.select(F.col("doc_id").alias("scan_id"), "width", "height", "new_width", "new_height", *colours, "reason")


def masked_mean_pool(spark: SparkSession, tables_dir: str, encoder_factory) -> DataFrame:
    """One pooled vector per non-blank query: the masked mean of the encoder's token vectors."""
    from pagelens.operators import inference as INF

    qs = Q.drop_blank_texts(table(spark, tables_dir, "search_queries").select("id", "text").distinct())
    return INF.pooled_tokens(qs, "id", "text", encoder_factory)
