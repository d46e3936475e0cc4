"""Corpus page images: byte selection, size gate and resize targets, all native."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.functions import images as I
from pagelens.functions import text as T
from pagelens.operators.common import fixed_rows, one_per_key, require_columns

GATE_OUTCOMES = ["no_bytes", "undecodable", "too_small", "unchanged", "shrunk"]


def select_corpus(raw: DataFrame) -> DataFrame:
    """``doc_id, image_bytes`` from raw corpus rows; every row kept."""
    require_columns(raw, ["id", "image"], "corpus pages")
    return raw.select(F.col("id").alias("doc_id"), F.col("image.bytes").alias("image_bytes"))


def gate_pages(raw: DataFrame, min_side: int = I.MIN_SIDE) -> DataFrame:
    """Per page: header size, whether it can be read, and why not."""
    d = select_corpus(raw).withColumn("_size", I.image_size("image_bytes"))
    reason = I.gate_reason("image_bytes", F.col("_size"), min_side)
    sizes = d.select(
        "doc_id",
        F.col("_size.width").alias("width"),
        F.col("_size.height").alias("height"),
        reason.isNull().alias("eligible"),
        reason.alias("reason"),
    )
    return one_per_key(sizes, ["doc_id"])  # after the images are reduced to sizes, so none is shuffled


def fit_pages(raw: DataFrame, min_side: int = I.MIN_SIDE, max_side: int = I.MAX_SIDE) -> DataFrame:
    """Eligible pages with the size they shrink to so the longer side is at most ``max_side``."""
    g = gate_pages(raw, min_side).where("eligible")
    fit = I.fit_within("width", "height", max_side)
    return g.select("doc_id", "width", "height", fit["width"].alias("new_width"), fit["height"].alias("new_height"))


def gate_report(raw: DataFrame, min_side: int = I.MIN_SIDE, max_side: int = I.MAX_SIDE) -> DataFrame:
    """Pages per gate outcome, always five rows."""
    g = gate_pages(raw, min_side)
    outcome = F.coalesce(
        F.col("reason"),
        F.when(F.greatest("width", "height") > max_side, "shrunk").otherwise("unchanged"),
    )
    counts = g.select(outcome.alias("o")).agg(*[F.count_if(F.col("o") == lab).alias(lab) for lab in GATE_OUTCOMES])
    return fixed_rows(counts, GATE_OUTCOMES, "outcome", "pages")


def payload_text(raw: DataFrame) -> DataFrame:
    """Each page's text-payload body lines joined with single spaces (``""`` when none).

    For corpora stored as text payloads this is the page's recognised text
    without any model.
    """
    texts = select_corpus(raw).select("doc_id", T.join_lines(I.payload_body_lines("image_bytes")).alias("text"))
    return one_per_key(texts, ["doc_id"])
