"""Operators over logged OCR runs and the per-page OCR text.

A page's OCR text is the text of its latest run by ``run_at``; runs may
arrive in any order, and rows equal in ``(doc_id, run_at)`` are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens.functions import text as T
from pagelens.operators.common import fixed_rows, one_per_key, require_columns, scalar_join

RUN_COLUMNS = ["doc_id", "run_at", "engine", "text_ocr"]
STATUSES = ["OK", "Empty", "Error"]
LENGTH_BUCKETS = ["null", "0", "1-9", "10-800", "801-20000", "20001+"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per ``(doc_id, run_at)``."""
    require_columns(runs, ["doc_id", "run_at"], "ocr runs")
    return one_per_key(runs, ["doc_id", "run_at"])


def latest_runs(runs: DataFrame) -> DataFrame:
    """Each page's latest run: ``doc_id, run_at, engine, text_ocr``.

    A max over ``struct(run_at, ...)`` per page; the aggregate is partial on
    the map side, so pages with many runs shrink before the shuffle and
    arrival order plays no part.
    """
    require_columns(runs, RUN_COLUMNS, "ocr runs")
    latest = runs.groupBy("doc_id").agg(
        F.max(F.struct("run_at", "engine", "text_ocr")).alias("r")
    )
    return latest.select("doc_id", "r.run_at", "r.engine", "r.text_ocr")


def run_value(runs: DataFrame, value: Column, name: str) -> DataFrame:
    """A value of each distinct run, computed before copies are dropped, so only it is shuffled."""
    require_columns(runs, ["doc_id", "run_at"], "ocr runs")
    return one_per_key(runs.select("doc_id", "run_at", value.alias(name)), ["doc_id", "run_at"])


def page_value(runs: DataFrame, value: Column, name: str) -> DataFrame:
    """A value of each page's latest run, computed before the latest is found, so only it is shuffled."""
    require_columns(runs, RUN_COLUMNS, "ocr runs")
    latest = runs.groupBy("doc_id").agg(F.max(F.struct("run_at", "engine", value.alias(name))).alias("r"))
    return latest.select("doc_id", f"r.{name}")


def page_texts(runs: DataFrame) -> DataFrame:
    """``doc_id, text_ocr`` of each page's latest run."""
    return latest_runs(runs).select("doc_id", "text_ocr")


def clean_run_texts(runs: DataFrame) -> DataFrame:
    """Every distinct run with its cleaned text (trim, collapse, blank short, cut long)."""
    return run_value(runs, T.clean_ocr_text("text_ocr"), "text_clean")


def run_error_flags(runs: DataFrame) -> DataFrame:
    """Every distinct run flagged when its text is an engine error marker."""
    return run_value(runs, T.has_ocr_error("text_ocr"), "is_error")


def run_status(runs: DataFrame) -> DataFrame:
    """Every distinct run classified as ``Error``, ``Empty`` or ``OK``."""
    return run_value(runs, T.ocr_status("text_ocr"), "status")


def page_snippets(runs: DataFrame) -> DataFrame:
    """A display snippet of each page's OCR text."""
    return page_value(runs, T.snippet("text_ocr"), "snippet")


def embedding_inputs(runs: DataFrame) -> DataFrame:
    """The text an encoder sees for each page: null when blank, else the first 512 characters."""
    return page_value(runs, T.embedding_input("text_ocr"), "embed_text")


def quality_counts(runs: DataFrame) -> DataFrame:
    """Pages by the status of their latest OCR text: always ``OK``, ``Empty``, ``Error``."""
    status = page_value(runs, T.ocr_status("text_ocr"), "status")
    counts = status.agg(*[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    return fixed_rows(counts, STATUSES, "status", "pages")


def length_profile(runs: DataFrame) -> DataFrame:
    """Pages by the length of their latest OCR text, in six fixed buckets."""
    n = F.length("text_ocr")
    bucket = (
        F.when(F.col("text_ocr").isNull(), "null")
        .when(n == 0, "0")
        .when(n < 10, "1-9")
        .when(n <= 800, "10-800")
        .when(n <= 20000, "801-20000")
        .otherwise("20001+")
    )
    b = page_value(runs, bucket, "bucket")
    counts = b.agg(*[F.count_if(F.col("bucket") == lab).alias(lab) for lab in LENGTH_BUCKETS])
    return fixed_rows(counts, LENGTH_BUCKETS, "bucket", "pages")


def _latest_and_previous(runs: DataFrame) -> DataFrame:
    """Per page run at least twice: ``doc_id``, struct ``p`` (previous run) and the latest run's columns.

    Two partial aggregates and a join on ``doc_id``; no per-page sort, so a page
    with very many runs is reduced on the map side.
    """
    latest = latest_runs(runs).select(
        "doc_id",
        F.col("run_at").alias("latest_run_at"),
        F.col("engine").alias("latest_engine"),
        F.col("text_ocr").alias("latest_text"),
    )
    earlier = (
        runs.select("doc_id", "run_at", "engine", "text_ocr")
        .join(latest.select("doc_id", "latest_run_at"), "doc_id")
        .where(F.col("run_at") < F.col("latest_run_at"))
        .groupBy("doc_id")
        .agg(F.max(F.struct("run_at", "engine", "text_ocr")).alias("p"))
    )
    return earlier.join(latest, "doc_id")


def rerun_changes(runs: DataFrame) -> DataFrame:
    """For pages run at least twice, the latest run against the one before it."""
    return _latest_and_previous(runs).select(
        "doc_id",
        F.col("p.run_at").alias("previous_run_at"),
        "latest_run_at",
        F.col("p.engine").alias("previous_engine"),
        "latest_engine",
        (~F.col("p.text_ocr").eqNullSafe(F.col("latest_text"))).alias("changed"),
    )


def engine_comparison(runs: DataFrame) -> DataFrame:
    """Per (previous engine, latest engine) pair of re-run pages: pages, changed pages, mean length change.

    Length is the character count of the stored text, 0 for null.
    """
    pairs = _latest_and_previous(runs).select(
        F.col("p.engine").alias("previous_engine"),
        F.col("latest_engine"),
        (~F.col("p.text_ocr").eqNullSafe(F.col("latest_text"))).alias("changed"),
        (F.coalesce(F.length("latest_text"), F.lit(0)) - F.coalesce(F.length("p.text_ocr"), F.lit(0))).alias("delta"),
    )
    return pairs.groupBy("previous_engine", "latest_engine").agg(
        F.count("*").alias("pages"),
        F.count_if("changed").alias("changed_pages"),
        F.avg("delta").alias("mean_length_change"),
    )


def _line_count(c) -> F.Column:
    return F.size(F.filter(F.split(F.coalesce(c, F.lit("")), "\n"), lambda x: x != ""))


def text_drift(runs: DataFrame) -> DataFrame:
    """Per page run at least twice: character and non-empty line counts of the previous and latest text.

    Null text counts as length 0 with no lines.
    """
    return _latest_and_previous(runs).select(
        "doc_id",
        F.coalesce(F.length("p.text_ocr"), F.lit(0)).alias("previous_length"),
        F.coalesce(F.length("latest_text"), F.lit(0)).alias("latest_length"),
        _line_count(F.col("p.text_ocr")).alias("previous_lines"),
        _line_count(F.col("latest_text")).alias("latest_lines"),
    ).withColumn("length_change", F.col("latest_length") - F.col("previous_length"))


def edit_distances(runs: DataFrame) -> DataFrame:
    """Per page run at least twice: the character edit distance between its previous and latest text.

    Null text counts as empty. Close texts need only a narrow band of the
    distance table, so the bound is widened step by step until it holds.
    """
    pairs = _latest_and_previous(runs).select(
        "doc_id", F.coalesce("p.text_ocr", F.lit("")).alias("a"), F.coalesce("latest_text", F.lit("")).alias("b")
    )
    bounds = "array(16, 256, 4096, 65536, 2147483647)"
    return pairs.selectExpr("doc_id", f"aggregate({bounds}, -1, (d, most) -> if(d >= 0, d, levenshtein(a, b, most))) AS edit_distance")


def recover_texts(corpus: DataFrame, runs: DataFrame) -> DataFrame:
    """Every corpus page with its latest good run, so that a failed rerun never hides an earlier text.

    ``state`` is ``current`` if the latest run is good, ``recovered`` if only
    an earlier one is, ``failed`` if none is and ``never_run`` without runs.
    """
    good = F.when(T.ocr_status("text_ocr") == "OK", F.struct("run_at", "engine", "text_ocr"))
    pages = runs.groupBy("doc_id").agg(F.max(good).alias("good"), F.max("run_at").alias("latest"), F.lit(True).alias("was_run"))
    state = (
        F.when(F.col("was_run").isNull(), "never_run")
        .when(F.col("good").isNull(), "failed")
        .when(F.col("good.run_at").eqNullSafe(F.col("latest")), "current")
        .otherwise("recovered")
    )
    ids = corpus.select(F.col("id").alias("doc_id")).distinct()
    return ids.join(pages, "doc_id", "left").select("doc_id", "good.run_at", "good.engine", "good.text_ocr", state.alias("state"))


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of runs into a per-page latest-run table.

    Newer runs replace older ones and new pages are inserted; an older run
    arriving late never replaces a newer one. The result does not depend on
    how runs are split into batches.
    """
    cols = RUN_COLUMNS
    return latest_runs(current.select(*cols).unionByName(batch.select(*cols)))


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def daily_runs(runs: DataFrame) -> DataFrame:
    """Runs, pages, error markers and blank texts per UTC day of ``run_at``."""
    d = distinct_runs(runs).select(
        utc_day("run_at").alias("day"),
        "doc_id",
        T.has_ocr_error("text_ocr").alias("is_error"),
        T.is_blank("text_ocr").alias("is_blank"),
    )
    return d.groupBy("day").agg(
        F.count("*").alias("runs"),
        F.countDistinct("doc_id").alias("pages"),
        F.count_if("is_error").alias("errors"),
        F.count_if("is_blank").alias("empty"),
    )


def find_documents(runs: DataFrame, pattern: str | None, limit: int | None = 5000) -> DataFrame:
    """Pages whose id matches a case-insensitive Java regex, with the full match count.

    The pattern is trimmed; a blank pattern matches every page. Rows come in
    ``doc_id`` order, at most ``limit`` of them (None keeps all).
    """
    pages = page_texts(runs)
    pat = (pattern or "").strip()
    if pat:
        pages = pages.where(F.col("doc_id").rlike("(?iu)" + pat))
    total = pages.agg(F.count("*").alias("matches"))
    ordered = pages.orderBy("doc_id")
    if limit is not None:
        ordered = ordered.limit(limit)
    return scalar_join(ordered, total).select("doc_id", "text_ocr", "matches")


def lookup_document(runs: DataFrame, doc_id: str) -> DataFrame:
    """One page's OCR text and status; no row when the page has no run."""
    one = runs.where(F.col("doc_id") == F.lit(doc_id))
    return page_texts(one).select("doc_id", "text_ocr", T.ocr_status("text_ocr").alias("status"))


def ocr_progress(corpus: DataFrame, runs: DataFrame) -> DataFrame:
    """Corpus pages that have been through OCR, against the corpus size."""
    ids = corpus.select(F.col("id").alias("doc_id")).distinct()
    done = runs.select("doc_id").distinct().join(ids, "doc_id", "left_semi")
    total = ids.agg(F.count("*").alias("total"))
    processed = done.agg(F.count("*").alias("processed"))
    return scalar_join(processed, total).select(
        "processed", "total", (F.col("total") - F.col("processed")).alias("remaining")
    )


def quality_by_document(corpus: DataFrame, runs: DataFrame) -> DataFrame:
    """Per source document: pages, pages with OCR, and OK / Empty / Error pages."""
    pages = corpus.select(F.col("id").alias("doc_id"), "doc_name").distinct()
    status = page_texts(runs).select("doc_id", T.ocr_status("text_ocr").alias("status"))
    joined = pages.join(status, "doc_id", "left")
    # Each page id occurs once after the distinct, so plain counts are page counts
    # and the aggregate stays partial even for a document holding most pages.
    return joined.groupBy("doc_name").agg(
        F.count("*").alias("pages"),
        F.count("status").alias("ocr_pages"),
        F.count_if(F.col("status") == "OK").alias("ok_pages"),
        F.count_if(F.col("status") == "Empty").alias("empty_pages"),
        F.count_if(F.col("status") == "Error").alias("error_pages"),
    )
