"""Upkeep of stored top-k results after page vectors were added, changed or removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HIT = ["query_id", "doc_id", "similarity"]


def _place() -> Column:
    """Sorts hits from best to worst: higher similarity first, ties by page id."""
    return F.struct((-F.col("similarity")).alias("low"), F.col("doc_id").alias("doc_id"))


def changed_pages(before: DataFrame, now: DataFrame) -> DataFrame:
    """``doc_id`` of every page whose set of vectors differs between two page vector tables.

    Added and removed pages are among them; repeated rows change nothing. Only
    ids and digests of the vectors are shuffled.
    """

    def marks(pages: DataFrame, side: str) -> DataFrame:
        digest = F.struct(F.xxhash64("embedding"), F.hash("embedding"), F.size("embedding"))
        return pages.select("doc_id", digest.alias("vector"), F.lit(side).alias("side"))

    sides = marks(before, "before").unionByName(marks(now, "now")).groupBy("doc_id", "vector")
    return sides.agg(F.min("side").alias("a"), F.max("side").alias("b")).where("a = b").select("doc_id").distinct()


def merge_changes(results: DataFrame, changed: DataFrame, fresh: DataFrame, k: int) -> DataFrame:
    """Stored results with the hits on changed pages replaced by ``fresh`` ones, and which queries that settles.

    ``fresh`` holds every query's best ``k`` among the changed pages as they are
    now. A page that is neither stored nor changed ranks behind the query's last
    stored hit. So the merged list is final (``settled``) if it is full and ends no
    later than there, or if fewer than ``k`` hits were stored, as then there were
    no other pages. The other queries lost a hit, or one fell, and nothing as good
    has come up. Every query with a stored or a fresh hit has a row; if it has no
    hit left, ``doc_id`` is null.
    """
    stored = results.groupBy("query_id").agg(F.count("*").alias("n"), F.max(_place()).alias("end"))
    kept = results.join(changed, "doc_id", "left_anti").select(_HIT)
    order = Window.partitionBy("query_id").orderBy(_place())
    merged = kept.unionByName(fresh.select(_HIT)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ends = merged.groupBy("query_id").agg(F.count("*").alias("now_n"), F.max(_place()).alias("now_end"))
    full = (F.col("now_n") == k) & (F.col("now_end") <= F.col("end"))
    settled = F.coalesce(F.col("n") < k, F.lit(True)) | F.coalesce(full, F.lit(False))
    queries = stored.join(ends, "query_id", "full").select("query_id", settled.alias("settled"))
    return queries.join(merged, "query_id", "left")


def changed_queries(before: DataFrame, now: DataFrame) -> DataFrame:
    """``query_id`` of every query whose ranked pages differ between two results tables."""
    rows = before.select("query_id", "doc_id", "rank", F.lit(0).alias("side")).unionByName(now.select("query_id", "doc_id", "rank", F.lit(1).alias("side")))
    return rows.groupBy("query_id", "doc_id", "rank").agg(F.count("*").alias("n")).where("n = 1").select("query_id").distinct()
