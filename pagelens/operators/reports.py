"""Report views over retrieval results, metrics, queries and OCR text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.functions import text as T
from pagelens.operators.common import scalar_join
from pagelens.operators.ocr import page_texts
from pagelens.operators.queries import distinct_queries

RESULT_COLUMNS = ["query_id", "doc_id", "similarity", "rank"]


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """``(name, rows)``: the row count of each named frame, one job per frame."""
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("name"), "rows") for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def take_first(df: DataFrame, n: int, by: list[str]) -> DataFrame:
    """The first ``n`` rows under a stated order (a sort plus limit, planned as a top-n)."""
    return df.orderBy(*by).limit(n)


def result_slice(results: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` result rows by ``query_id`` as text, then rank."""
    return results.select(*RESULT_COLUMNS).orderBy("query_id", "rank").limit(n)


def _runs_of(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Only the runs of pages that occur in ``results``, before any per-page work."""
    return runs.join(results.select("doc_id"), "doc_id", "left_semi")


def retrieved_documents(runs: DataFrame, results: DataFrame) -> DataFrame:
    """OCR text of the pages that occur in ``results``.

    Runs are cut to the hit pages first, so the per-page latest-run
    aggregate touches only those pages.
    """
    return page_texts(_runs_of(runs, results))


def retrieved_queries(queries: DataFrame, results: DataFrame) -> DataFrame:
    """Queries that occur in ``results``, with their text."""
    q = queries.select(F.col("id").alias("query_id"), F.col("text").alias("query_text")).distinct()
    return q.join(results.select("query_id"), "query_id", "left_semi")


def metrics_export(metrics: DataFrame, col: str = "precision_at_10") -> DataFrame:
    """Every query's precision, for the report bundle."""
    return metrics.select("query_id", col)


def results_for_query(results: DataFrame, query_id: str, k: int = 10) -> DataFrame:
    """One query's hits with rank at most ``k``, in rank order."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return (
        results.where((F.col("query_id") == F.lit(query_id)) & (F.col("rank") <= k))
        .select(*RESULT_COLUMNS)
        .orderBy("rank")
    )


def lookup_query_metric(metrics: DataFrame, query_id: str, col: str = "precision_at_10") -> DataFrame:
    """One query's precision; no row when it has none."""
    return metrics.where(F.col("query_id") == F.lit(query_id)).select("query_id", col)


def hit_details(results: DataFrame, queries: DataFrame, metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Every hit with its query text, query precision, page text, snippet and OCR status.

    Three left equi-joins on unique keys; a missing query, metric or page
    gives nulls, never a lost hit.
    """
    q = distinct_queries(queries).select(F.col("id").alias("query_id"), F.col("text").alias("query_text"))
    m = metrics.select("query_id", "precision_at_10")
    t = page_texts(_runs_of(runs, results))
    j = results.join(q, "query_id", "left").join(m, "query_id", "left").join(t, "doc_id", "left")
    return j.select(
        "query_id",
        "rank",
        "doc_id",
        "similarity",
        "query_text",
        "precision_at_10",
        "text_ocr",
        T.snippet("text_ocr").alias("snippet"),
        T.ocr_status("text_ocr").alias("ocr_status"),
    )


def overview_kpis(results: DataFrame, metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Queries with results, pages with OCR runs, result rows and mean precision."""
    r = results.agg(F.countDistinct("query_id").alias("n_queries"), F.count("*").alias("n_results"))
    d = runs.agg(F.countDistinct("doc_id").alias("n_docs"))
    m = metrics.agg(F.avg(T.to_number(F.col("precision_at_10"))).alias("avg_precision_at_10"))
    return scalar_join(scalar_join(r, d), m).select("n_queries", "n_docs", "n_results", "avg_precision_at_10")


def precision_value_counts(metrics: DataFrame, col: str = "precision_at_10") -> DataFrame:
    """How many queries reached each precision value (values that are numbers)."""
    v = metrics.select(T.to_number(F.col(col)).alias("value")).where(F.col("value").isNotNull())
    return v.groupBy(F.col("value").alias(col)).agg(F.count("*").alias("queries"))


def retrieval_summary(metrics: DataFrame, col: str = "precision_at_10") -> DataFrame:
    """Queries evaluated, queries with at least one relevant hit, their share, and mean precision."""
    return metrics.agg(
        F.count("*").alias("queries"),
        F.count_if(F.col("relevant_retrieved") > 0).alias("queries_with_hit"),
        (F.count_if(F.col("relevant_retrieved") > 0) / F.count("*")).alias("hit_rate"),
        F.avg(T.to_number(F.col(col))).alias(f"mean_{col}"),
    )


def precision_by_source_document(
    metrics: DataFrame, raw_judgements: DataFrame, corpus: DataFrame, col: str = "precision_at_10"
) -> DataFrame:
    """Per source document: queries with a relevant page in it, and their mean precision.

    Shows which documents retrieval serves badly. A query counts once per
    document however many of its relevant pages the document holds.
    """
    rel = (
        raw_judgements.groupBy("query_id", F.col("corpus_id").alias("doc_id"))
        .agg(F.max("score").alias("score"))
        .where(F.col("score") > 0)
    )
    docs = corpus.select(F.col("id").alias("doc_id"), "doc_name").distinct()
    pairs = rel.join(docs, "doc_id").select("doc_name", "query_id").distinct()
    m = metrics.select("query_id", T.to_number(F.col(col)).alias("p"))
    return (
        pairs.join(m, "query_id")
        .groupBy("doc_name")
        .agg(F.count("*").alias("queries"), F.avg("p").alias(f"mean_{col}"))
    )
