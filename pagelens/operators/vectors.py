"""Vector-table quality: validation, normalisation and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.functions import text as T
from pagelens.functions import vectors as V
from pagelens.operators.common import scalar_join
from pagelens.operators.ocr import page_texts

UNIT_TOLERANCE = 1e-3


def normalize_vectors(pages: DataFrame) -> DataFrame:
    """Every distinct page-vector row scaled to unit length (zero vectors stay zero)."""
    d = pages.select("doc_id", "model", "embedding").distinct()
    return d.select("doc_id", V.l2_normalize("embedding").alias("embedding"))


def dominant_dimension(pages: DataFrame) -> DataFrame:
    """One row ``dim``: the most common length among non-empty vectors, ties to the larger."""
    lengths = pages.select(F.size("embedding").alias("n")).where(F.col("n") > 0)
    counts = lengths.groupBy("n").agg(F.count("*").alias("c"))
    return counts.agg(F.max(F.struct("c", "n")).alias("m")).select(F.col("m.n").alias("dim"))


def check_vectors(pages: DataFrame, tolerance: float = UNIT_TOLERANCE) -> DataFrame:
    """Distinct page-vector rows with ``length`` and ``reason``, the first failed check or null.

    Checks in order: null, empty, wrong dimension, non-finite values, zero norm,
    norm off 1 by more than ``tolerance``.
    """
    d = pages.select("doc_id", "model", "embedding").distinct()
    dim = dominant_dimension(d)
    j = scalar_join(d, dim)
    e = F.col("embedding")
    n = V.norm(e)
    reason = (
        F.when(e.isNull(), "null")
        .when(F.size(e) == 0, "empty")
        .when(F.col("dim").isNull() | (F.size(e) != F.col("dim")), "wrong_dimension")
        .when(~V.all_finite(e), "non_finite")
        .when(n == 0, "zero_norm")
        .when(F.abs(n - 1.0) > tolerance, "not_unit")
    )
    return j.select(
        "doc_id", "model", "embedding", F.size(e).alias("length"), reason.alias("reason")
    ).withColumn("length", F.when(e.isNull(), F.lit(None)).otherwise(F.col("length")).cast("int"))


def embedding_coverage(corpus: DataFrame, runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Corpus pages with OCR, with usable text and with a usable vector, and the gaps between."""
    ids = corpus.select(F.col("id").alias("doc_id")).distinct()
    texts = page_texts(runs)
    ocr = texts.select("doc_id").join(ids, "doc_id", "left_semi")
    text_ok = texts.where(~T.is_blank("text_ocr")).select("doc_id").join(ids, "doc_id", "left_semi")
    vec_ok = (
        pages.where(V.is_usable("embedding")).select("doc_id").distinct().join(ids, "doc_id", "left_semi")
    )
    flags = (
        ids.join(ocr.withColumn("o", F.lit(1)), "doc_id", "left")
        .join(text_ok.withColumn("t", F.lit(1)), "doc_id", "left")
        .join(vec_ok.withColumn("v", F.lit(1)), "doc_id", "left")
    )
    has_t, has_v = F.col("t").isNotNull(), F.col("v").isNotNull()
    return flags.agg(
        F.count("*").alias("pages"),
        F.count("o").alias("ocr_pages"),
        F.count("t").alias("text_pages"),
        F.count("v").alias("vector_pages"),
        F.count_if(has_t & ~has_v).alias("text_without_vector"),
        F.count_if(has_v & ~has_t).alias("vector_without_text"),
    )


def unreachable_judgements(raw_judgements: DataFrame, corpus: DataFrame, pages: DataFrame) -> DataFrame:
    """Relevant judged pairs retrieval can never hit: page not in corpus, or no usable vector."""
    rel = (
        raw_judgements.groupBy("query_id", F.col("corpus_id").alias("doc_id"))
        .agg(F.max("score").alias("score"))
        .where(F.col("score") > 0)
    )
    ids = corpus.select(F.col("id").alias("doc_id"), F.lit(1).alias("in_corpus")).distinct()
    vec = pages.where(V.is_usable("embedding")).select("doc_id", F.lit(1).alias("has_vec")).distinct()
    j = rel.join(ids, "doc_id", "left").join(vec, "doc_id", "left")
    reason = F.when(F.col("in_corpus").isNull(), "not_in_corpus").when(F.col("has_vec").isNull(), "no_vector")
    return j.select("query_id", "doc_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def approx_distinct_ids(sources: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per named single-column frame."""
    parts = [
        df.agg(F.approx_count_distinct(df.columns[0], rsd).alias("approx_distinct")).select(
            F.lit(name).alias("source"), "approx_distinct"
        )
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
