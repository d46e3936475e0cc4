"""Distinct pages over any period, estimated from one stored sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.operators.ocr import utc_day

#: Logarithm of a sketch's size; 14 gives a standard error under 1% in at most 16 KB.
PRECISION = 14
PERIODS = (1, 7, 28, 91)


def update_daily_sketches(runs: DataFrame, path: str, stored: DataFrame | None = None) -> None:
    """Add logged runs to the daily sketches at ``path``: ``sketch`` in one folder per UTC ``day``.

    ``stored`` is the table as it is so far, or None for a new one. Only the
    folders of days that occur in ``runs`` are written, so late runs cost what
    their own days hold. Adding runs again changes nothing.
    """
    new = runs.select(utc_day("run_at").alias("day"), "doc_id").groupBy("day").agg(F.hll_sketch_agg("doc_id", F.lit(PRECISION)).alias("sketch"))
    if stored is not None:
        touched = stored.select("day", "sketch").join(new.select("day"), "day", "left_semi")
        new = new.unionByName(touched).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def distinct_pages(sketches: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """``last_day, days, approx_pages``: pages with a run in the ``days`` days up to each day that has runs.

    Sketches are united, so a page run on several days counts once. Only the
    sketches are read; a day's goes to every period it lies in.
    """
    ends = F.explode(F.array(*map(F.lit, periods))).alias("days")
    days = sketches.select("day", "sketch", ends).withColumn("last_day", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))))
    known = sketches.select(F.col("day").alias("last_day"))
    united = days.join(known, "last_day", "left_semi").groupBy("last_day", "days").agg(F.hll_union_agg("sketch").alias("sketch"))
    return united.select("last_day", "days", F.hll_sketch_estimate("sketch").alias("approx_pages"))
