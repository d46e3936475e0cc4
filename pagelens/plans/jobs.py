"""End-to-end batch jobs.

Each job writes its stages as Parquet (or CSV for the report bundle) and
reads the written table back for the next stage, so lineage is cut at every
stage, a lost executor recomputes at most one stage, and model stages never
run twice. Row counts are collected with ``observe`` during the writes rather
than by separate passes.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagelens.operators import evaluation as E
from pagelens.operators import inference as INF
from pagelens.operators import keywords as KW
from pagelens.operators import layout as L
from pagelens.operators import ocr as O
from pagelens.operators import refresh as RF
from pagelens.operators import reports as R
from pagelens.operators import retrieval as RT
from pagelens.sources import csv as C
from pagelens.sources import tables as S

log = logging.getLogger(__name__)

BUNDLE_PARTS = {
    "queries": "query_id string, query_text string",
    "results": "query_id string, doc_id string, similarity float, rank int",
    "ocr": "doc_id string, text_ocr string",
    "metrics": "query_id string, precision_at_10 double",
}


def _write_counted(df: DataFrame, path: str, name: str, files: int | None = None) -> int:
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    S.write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, files)
    return int(obs.get["rows"])


@dataclass
class JobResult:
    """What a job returns: its headline frame, row counts per written stage and figures."""

    frame: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    figures: dict[str, float | None] = field(default_factory=dict)


def layout_job(spark: SparkSession, source: str | list[str], out_dir: str, files: int | None = None) -> JobResult:
    """Flatten pages to regions, then per-category counts, mean area and share.

    Writes ``regions``, ``category_stats`` and ``category_shares`` under
    ``out_dir`` (each replaced whole) and returns the combined report.
    """
    pages = S.read_source(spark, source, sample_rows=0)
    # Pages and regions are both counted during the one pass that writes the regions.
    page_obs = Observation(f"pages_{uuid.uuid4().hex[:8]}")
    counted_pages = pages.observe(page_obs, F.count(F.lit(1)).alias("rows"))
    counts = {"regions": _write_counted(L.flatten_regions(counted_pages), f"{out_dir}/regions", "regions", files)}
    counts["pages"] = int(page_obs.get["rows"])
    regions = spark.read.parquet(f"{out_dir}/regions")
    report_path = f"{out_dir}/_category_report"
    counts["categories"] = _write_counted(L.category_report(regions), report_path, "categories", 1)
    report = spark.read.parquet(report_path)
    ordered = report.orderBy(F.col("num_regions").desc(), F.col("category_id").asc_nulls_last())
    shares = report.orderBy(F.col("ratio").desc(), F.col("category_id").asc_nulls_last())
    tables = {
        "category_stats": ordered.select("category_id", "num_regions", "avg_area"),
        "category_shares": shares.select("category_id", "num_regions", "ratio"),
    }
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda item: S.write_table(item[1], f"{out_dir}/{item[0]}", 1), tables.items()))
    log.info("layout job row counts: %s", counts)
    return JobResult(ordered, counts)


def retrieval_job(
    query_vectors: DataFrame,
    page_vectors: DataFrame,
    judgements: DataFrame,
    out_dir: str,
    k: int = 10,
) -> JobResult:
    """Exact top ``k`` per query, judged against the judgements, with Precision@k.

    Writes ``results`` (query_id, doc_id, similarity, rank) and ``metrics``
    under ``out_dir``; returns the metrics and the unweighted mean precision.
    """
    spark = query_vectors.sparkSession
    counts = {"results": _write_counted(RT.top_k_pages(query_vectors, page_vectors, k), f"{out_dir}/results", "results")}
    results = spark.read.parquet(f"{out_dir}/results")
    metrics = E.precision_at_k(E.judge_results(results, judgements), k)
    col = f"precision_at_{k}"
    obs = Observation(f"metrics_{uuid.uuid4().hex[:8]}")
    value = F.when(~F.isnan(col), F.col(col))
    S.write_table(
        metrics.observe(obs, F.count(F.lit(1)).alias("rows"), F.avg(value).alias("mean")), f"{out_dir}/metrics"
    )
    counts["metrics"] = int(obs.get["rows"])
    mean = obs.get["mean"]
    metrics = spark.read.parquet(f"{out_dir}/metrics")
    log.info("mean precision@%d: %s", k, mean)
    return JobResult(metrics, counts, {f"mean_precision_at_{k}": mean})


def refresh_results(
    results: DataFrame,
    metrics: DataFrame,
    before: DataFrame,
    now: DataFrame,
    query_vectors: DataFrame,
    judgements: DataFrame,
    out_dir: str,
    k: int = 10,
) -> JobResult:
    """Bring stored results and metrics up to date with the current page vectors.

    ``results`` and ``metrics`` are what :func:`retrieval_job` or this job wrote
    for the page vectors ``before``, with the same queries and judgements. All
    queries are scored against the changed pages only; those that
    :func:`pagelens.operators.refresh.merge_changes` leaves open are then ranked
    over all pages. Precision@k is worked out again where the ranked pages
    changed. Writes ``results`` and ``metrics`` under ``out_dir``, which must be
    another folder than the old tables', and returns the results with the number
    of queries ranked anew and changed.
    """
    spark = now.sparkSession
    S.write_table(RF.changed_pages(before, now), f"{out_dir}/_changed_pages")
    changed = spark.read.parquet(f"{out_dir}/_changed_pages")
    fresh = RT.top_k_pages(query_vectors, now.join(changed, "doc_id", "left_semi"), k)
    S.write_table(RF.merge_changes(results, changed, fresh, k), f"{out_dir}/_merged")
    merged = spark.read.parquet(f"{out_dir}/_merged")
    open_ = merged.where("not settled").select("query_id").distinct()
    counts = {"changed_pages": changed.count(), "ranked_queries": open_.count()}
    done = merged.where("settled and doc_id is not null").select("query_id", "doc_id", "similarity", "rank")
    if counts["ranked_queries"]:
        done = done.unionByName(RT.top_k_pages(query_vectors.join(open_, "query_id", "left_semi"), now, k))
    counts["results"] = _write_counted(done, f"{out_dir}/results", "results")
    current = spark.read.parquet(f"{out_dir}/results")
    S.write_table(RF.changed_queries(results, current), f"{out_dir}/_changed_queries")
    moved = spark.read.parquet(f"{out_dir}/_changed_queries")
    counts["changed_queries"] = moved.count()
    anew = E.precision_at_k(E.judge_results(current.join(moved, "query_id", "left_semi"), judgements), k)
    counts["metrics"] = _write_counted(metrics.join(moved, "query_id", "left_anti").unionByName(anew), f"{out_dir}/metrics", "metrics")
    log.info("refreshed results: %s", counts)
    return JobResult(current, counts)


def _write_metrics(hits: DataFrame, path: str, k: int) -> float | None:
    """Write Precision@k of judged hits; returns the unweighted mean."""
    obs = Observation(f"precision_{uuid.uuid4().hex[:8]}")
    S.write_table(E.precision_at_k(hits, k).observe(obs, F.avg(f"precision_at_{k}").alias("mean")), path)
    return obs.get["mean"]


def _marked(results: DataFrame, judgements: DataFrame) -> DataFrame:
    relevant = E.relevant_pairs(judgements).select("query_id", "doc_id", F.lit(1).alias("is_relevant"))
    return results.join(relevant, ["query_id", "doc_id"], "left").fillna(0, ["is_relevant"])


def keyword_job(runs: DataFrame, queries: DataFrame, judgements: DataFrame, out_dir: str, k: int = 10, depth: int | None = None) -> JobResult:
    """Keyword search over every page's latest text: best ``k`` pages per query, judged, with Precision@k.

    Writes ``page_terms``, ``ranking`` (down to ``depth``, by default ``k``),
    ``results`` and ``metrics`` under ``out_dir``.
    """
    spark = runs.sparkSession
    # A text takes less room in the shuffle than its terms.
    S.write_table(O.page_texts(runs).select("doc_id", KW.terms("text_ocr").alias("terms")), f"{out_dir}/page_terms")
    ranking = KW.keyword_top_k(queries, spark.read.parquet(f"{out_dir}/page_terms"), max(k, depth or k))
    S.write_table(ranking, f"{out_dir}/ranking")
    top = spark.read.parquet(f"{out_dir}/ranking").where(F.col("rank") <= k)
    S.write_table(_marked(top, judgements).select("query_id", "rank", "doc_id", "score", "is_relevant"), f"{out_dir}/results")
    results = spark.read.parquet(f"{out_dir}/results")
    mean = _write_metrics(results, f"{out_dir}/metrics", k)
    log.info("mean precision@%d by keywords: %s", k, mean)
    return JobResult(results, figures={f"mean_precision_at_{k}": mean})


def fused_job(
    query_vectors: DataFrame, page_vectors: DataFrame, runs: DataFrame, queries: DataFrame, judgements: DataFrame, out_dir: str, k: int = 10, depth: int = 100
) -> JobResult:
    """Vector and keyword search fused into one top ``k`` per query, with the mean Precision@k of all three.

    Each ranking enters with its best ``depth`` pages. Writes ``results``,
    ``metrics`` and the three means as ``comparison`` under ``out_dir``.
    """
    spark = runs.sparkSession
    means = {"keyword": keyword_job(runs, queries, judgements, f"{out_dir}/keyword", k, depth).figures[f"mean_precision_at_{k}"]}
    S.write_table(RT.top_k_pages(query_vectors, page_vectors, depth), f"{out_dir}/vector/ranking")
    vector = spark.read.parquet(f"{out_dir}/vector/ranking")
    means["vector"] = _write_metrics(_marked(vector.where(F.col("rank") <= k), judgements), f"{out_dir}/vector/metrics", k)
    fused = KW.fuse_rankings(vector, spark.read.parquet(f"{out_dir}/keyword/ranking"), k)
    columns = ["query_id", "rank", "doc_id", "score", "vector_rank", "keyword_rank", "is_relevant"]
    S.write_table(_marked(fused, judgements).select(*columns), f"{out_dir}/results")
    results = spark.read.parquet(f"{out_dir}/results")
    means["fused"] = _write_metrics(results, f"{out_dir}/metrics", k)
    S.write_table(spark.createDataFrame(list(means.items()), "ranking string, mean_precision double"), f"{out_dir}/comparison", 1)
    log.info("mean precision@%d: %s", k, means)
    return JobResult(results, figures=means)


def _fingerprint_cols(df: DataFrame) -> list:
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(20,0)")
    return [F.count(F.lit(1)).alias("rows"), F.sum(row_hash).alias("hash")]


def export_bundle(
    results: DataFrame,
    metrics: DataFrame,
    runs: DataFrame,
    queries: DataFrame,
    out_dir: str,
    n: int = 1000,
    verify: bool = True,
) -> JobResult:
    """Write the report bundle: a result slice, its pages' OCR text, its queries, all metrics.

    The slice is written first and read back, so the other parts are cut to
    exactly the rows exported. Each part's row count and an order-free hash
    of its rows are observed while it is written; with ``verify`` every part
    is read back with its declared schema and must give the same figures.
    """
    spark = results.sparkSession
    written: dict[str, Observation] = {}

    def write(name: str, df: DataFrame, files: int | None = None) -> None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in _bundle_schema(spark, name).fields])
        obs = Observation(f"bundle_{name}_{uuid.uuid4().hex[:8]}")
        C.write_csv(df.observe(obs, *_fingerprint_cols(df)), f"{out_dir}/{name}", files=files)
        written[name] = obs

    write("results", R.result_slice(results, n), files=1)
    sliced = C.read_csv(spark, f"{out_dir}/results", BUNDLE_PARTS["results"])
    parts = {
        "ocr": R.retrieved_documents(runs, sliced),
        "queries": R.retrieved_queries(queries, sliced),
        "metrics": R.metrics_export(metrics),
    }
    # The three parts are independent jobs; submitting them together lets the
    # scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        list(pool.map(lambda item: write(*item), parts.items()))
    counts = {name: int(obs.get["rows"]) for name, obs in written.items()}
    if verify:

        def check(name: str) -> None:
            back = C.read_csv(spark, f"{out_dir}/{name}", BUNDLE_PARTS[name])
            got = back.agg(*_fingerprint_cols(back)).first()
            if (got["rows"], got["hash"]) != (written[name].get["rows"], written[name].get["hash"]):
                raise RuntimeError(f"bundle part {name!r} does not read back as written")

        with ThreadPoolExecutor(max_workers=len(written)) as pool:
            list(pool.map(check, list(written)))
    return JobResult(sliced, counts)


def _bundle_schema(spark: SparkSession, name: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(BUNDLE_PARTS[name])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def bundle_status(spark: SparkSession, bundle_dir: str) -> DataFrame:
    """One row per required part: whether it exists and how many data rows it reads back."""
    rows = []
    for name, schema in BUNDLE_PARTS.items():
        path = f"{bundle_dir}/{name}"
        present = _exists(spark, path)
        n = C.read_csv(spark, path, schema).count() if present else None
        rows.append((name, present, n))
    return spark.createDataFrame(rows, "part string, present boolean, rows bigint")


def load_bundle(spark: SparkSession, bundle_dir: str) -> dict[str, DataFrame]:
    """Read the four bundle parts with declared schemas; raise naming every missing part."""
    missing = [name for name in BUNDLE_PARTS if not _exists(spark, f"{bundle_dir}/{name}")]
    if missing:
        raise FileNotFoundError(f"report bundle {bundle_dir!r} lacks part(s): {', '.join(missing)}")
    return {name: C.read_csv(spark, f"{bundle_dir}/{name}", schema) for name, schema in BUNDLE_PARTS.items()}


def ocr_job(corpus: DataFrame, out_path: str, decoder, recognizer_factory, **kw) -> JobResult:
    """OCR every distinct corpus page once and write the OCR table.

    Reports pages processed against distinct pages read.
    """
    spark = corpus.sparkSession
    processed = _write_counted(INF.ocr_pages(corpus, decoder, recognizer_factory, **kw), out_path, "ocr")
    read = corpus.select("id").distinct().count()
    log.info("OCR processed %d of %d pages", processed, read)
    return JobResult(spark.read.parquet(out_path), {"processed": processed, "read": read})


def resume_ocr(
    corpus: DataFrame,
    out_path: str,
    decoder,
    recognizer_factory,
    batches: int = 8,
    **kw,
) -> JobResult:
    """Continue an interrupted OCR job: process only pages without a row, in batches.

    Remaining pages are split by a hash of their id; each batch is appended
    by its own write, which commits whole or not at all, so a stop loses at
    most the batch in flight and no page is ever written twice.
    """
    spark = corpus.sparkSession
    schema = INF.ocr_pages(corpus, decoder, recognizer_factory, **kw).schema
    added = 0
    for b in range(batches):
        todo = corpus
        if _exists(spark, out_path):  # a stopped first write leaves a folder without files
            done = spark.read.schema(schema).parquet(out_path).select(F.col("doc_id").alias("id"))
            todo = corpus.join(done, "id", "left_anti")
        part = todo.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == b)
        out = INF.ocr_pages(part, decoder, recognizer_factory, **kw)
        obs = Observation(f"ocr_batch_{b}_{uuid.uuid4().hex[:8]}")
        out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(out_path)
        added += int(obs.get["rows"])
    return JobResult(spark.read.schema(schema).parquet(out_path), {"added": added})


def embed_texts_job(df: DataFrame, id_col: str, text_col: str, encoder_factory, out_path: str, out_id: str, **kw) -> JobResult:
    """Embed non-blank texts and write the vector table ``(out_id, text_content, embedding)``."""
    n = _write_counted(INF.embed_texts(df, id_col, text_col, encoder_factory, out_id=out_id, **kw), out_path, "embedded")
    return JobResult(df.sparkSession.read.parquet(out_path), {"rows": n})


def refresh_page_embeddings(
    runs: DataFrame,
    previous: DataFrame,
    encoder_factory,
    out_path: str,
    **kw,
) -> JobResult:
    """Bring a page vector table up to date with the current OCR runs.

    Only pages whose latest text is new or changed go to the encoder;
    unchanged pages keep their vectors, and pages whose text became blank or
    disappeared lose their row. The merged table is written to ``out_path``.
    """
    from pagelens.functions import text as T

    current = O.page_texts(runs).where(~T.is_blank("text_ocr")).select(
        "doc_id", F.col("text_ocr").alias("text_content")
    )
    prev = previous.select("doc_id", F.col("text_content").alias("prev_text"), "embedding")
    j = current.join(prev, "doc_id", "left")
    unchanged = j.where(F.col("text_content") == F.col("prev_text")).select("doc_id", "text_content", "embedding")
    changed = j.where(F.col("prev_text").isNull() | (F.col("text_content") != F.col("prev_text"))).select(
        "doc_id", "text_content"
    )
    fresh = INF.embed_texts(changed, "doc_id", "text_content", encoder_factory, **kw)
    obs = Observation(f"reembedded_{uuid.uuid4().hex[:8]}")
    merged = unchanged.unionByName(fresh.observe(obs, F.count(F.lit(1)).alias("rows")))
    S.write_table(merged, out_path)
    return JobResult(runs.sparkSession.read.parquet(out_path), {"embedded": int(obs.get["rows"])})


def evaluate_end_to_end(
    corpus: DataFrame,
    queries: DataFrame,
    judgements: DataFrame,
    decoder,
    recognizer_factory,
    encoder_factory,
    out_dir: str,
    k: int = 10,
) -> JobResult:
    """OCR, embed pages and queries, retrieve the top ``k`` and score Precision@k, writing every stage."""
    ocr = ocr_job(corpus, f"{out_dir}/ocr", decoder, recognizer_factory)
    pages = embed_texts_job(ocr.frame, "doc_id", "text_ocr", encoder_factory, f"{out_dir}/page_vectors", "doc_id")
    qs = embed_texts_job(
        queries.select("id", "text").distinct(), "id", "text", encoder_factory, f"{out_dir}/query_vectors", "query_id"
    )
    res = retrieval_job(qs.frame, pages.frame, judgements, out_dir, k)
    res.counts.update({"ocr": ocr.counts["processed"], "page_vectors": pages.counts["rows"], "query_vectors": qs.counts["rows"]})
    return res
