"""Vector retrieval: exact scoring of query and page vectors, top k, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.functions import vectors as V
from pagelens.operators.common import require_columns
from pagelens.operators.near_pairs import near_pairs
from pagelens.operators.scoring import BlockSizes, all_pair_scores, best_per_pair, block_scores, distinct_vectors, merge_top_k


def query_vectors(df: DataFrame) -> DataFrame:
    """Distinct ``(id, embedding)`` rows of a query vector table."""
    require_columns(df, ["query_id", "embedding"], "query vectors")
    return distinct_vectors(df, "query_id")


def page_vectors(df: DataFrame) -> DataFrame:
    """Distinct ``(id, embedding)`` rows of a page vector table."""
    require_columns(df, ["doc_id", "embedding"], "page vectors")
    return distinct_vectors(df, "doc_id")


def score_all_pairs(queries: DataFrame, pages: DataFrame, sizes: BlockSizes = BlockSizes()) -> DataFrame:
    """Every query against every page: ``query_id, doc_id, similarity`` for each scored pair."""
    return all_pair_scores(query_vectors(queries), page_vectors(pages), sizes)


def top_k_pages(queries: DataFrame, pages: DataFrame, k: int = 10, sizes: BlockSizes = BlockSizes()) -> DataFrame:
    """Each query's best ``k`` pages by exact score, ranked from 1, ties by ``doc_id``.

    Repeated page rows need no removal first, since a pair counts once, with its
    best score. So pages are scored where they lie if the queries can be broadcast.
    """
    require_columns(pages, ["doc_id", "embedding"], "page vectors")
    rows = pages.select(F.col("doc_id").alias("id"), F.col("embedding").cast("array<float>").alias("embedding"))
    cands = block_scores(query_vectors(queries), rows, mode="top_k", k=k, sizes=sizes)
    return merge_top_k(cands, k)


def judged_pair_scores(judgements: DataFrame, queries: DataFrame, pages: DataFrame) -> DataFrame:
    """Dot product of each judged query-page pair whose two sides have vectors.

    Judged pairs are sparse, so this is two equi-joins on the ids and a native
    dot product per joined row; no pair outside the judgements is scored.
    """
    pairs = judgements.select("query_id", F.col("corpus_id").alias("doc_id")).distinct()
    q = query_vectors(queries).select(F.col("id").alias("query_id"), F.col("embedding").alias("qv"))
    p = page_vectors(pages).select(F.col("id").alias("doc_id"), F.col("embedding").alias("pv"))
    scored = pairs.join(q, "query_id").join(p, "doc_id").select(
        "query_id", "doc_id", V.dot("qv", "pv").alias("similarity")
    )
    return (
        scored.where(F.col("similarity").isNotNull())
        .groupBy("query_id", "doc_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def valid_page_vectors(pages: DataFrame) -> DataFrame:
    """``id`` and ``embedding`` of page vectors that are non-null, non-empty, finite and of non-zero norm."""
    require_columns(pages, ["doc_id", "embedding"], "page vectors")
    rows = pages.select(F.col("doc_id").alias("id"), F.col("embedding").cast("array<float>").alias("embedding"))
    return rows.where(V.is_valid("embedding"))


def duplicate_page_pairs(pages: DataFrame, threshold: float = 0.95, sizes: BlockSizes = BlockSizes()) -> DataFrame:
    """Pairs of different pages whose vectors score at least ``threshold``.

    Pages meet only where :func:`pagelens.operators.near_pairs.near_pairs` can't
    rule out such a score; of ``sizes``, only ``page_chunk`` matters.
    """
    return near_pairs(valid_page_vectors(pages), threshold, sizes.page_chunk).select(
        F.col("query_id").alias("doc_a"), F.col("doc_id").alias("doc_b"), "similarity"
    )
