"""Operators over search queries and their texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.functions import text as T
from pagelens.operators.common import one_per_key, require_columns
from pagelens.operators.ocr import page_texts


def distinct_queries(queries: DataFrame) -> DataFrame:
    """One row per query id (rows equal in id are copies)."""
    require_columns(queries, ["id", "text"], "queries")
    return one_per_key(queries.select("id", "text"), ["id"])


def drop_blank_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop rows whose text is null or only whitespace; they cannot be embedded."""
    return df.where(~T.is_blank(text_col))


def query_labels(queries: DataFrame) -> DataFrame:
    """``id | text`` labels and their split back into id and text."""
    q = queries.select("id", "text").distinct()
    lab = T.query_label("id", "text")
    parts = T.split_label(lab)
    return q.select(
        "id",
        lab.alias("label"),
        F.element_at(parts, 1).alias("label_id"),
        F.element_at(parts, 2).alias("label_text"),
    )


def select_texts(runs: DataFrame, queries: DataFrame) -> DataFrame:
    """Page OCR texts and query texts in one ``(id, kind, text_content)`` shape."""
    pages = page_texts(runs).select(
        F.col("doc_id").alias("id"), F.lit("page").alias("kind"), F.col("text_ocr").alias("text_content")
    )
    qs = distinct_queries(queries).select(
        "id", F.lit("query").alias("kind"), F.col("text").alias("text_content")
    )
    return pages.unionByName(qs)


def queries_without_metrics(queries: DataFrame, query_vectors: DataFrame) -> DataFrame:
    """Queries with no vector row, because the text is blank or it was never embedded."""
    q = distinct_queries(queries)
    missing = q.join(query_vectors.select(F.col("query_id").alias("id")), "id", "left_anti")
    return missing.select(
        F.col("id").alias("query_id"),
        F.when(T.is_blank("text"), "blank_text").otherwise("no_vector").alias("reason"),
    )
